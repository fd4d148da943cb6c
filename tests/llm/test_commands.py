"""End-to-end tests for the corpus CLI. All texts, turns and URLs are synthetic."""

import random

import numpy as np
import pytest

from clickloom import filesystem
from clickloom.cli import parse
from clickloom.llm.commands import PROGRAM
from clickloom.llm.queries import BYTE_RANKS, CHAT_TOKENIZER, WORD_TOKENIZER
from clickloom.llm.storage import TABLES
from clickloom.llm.vocabulary import TOKEN_ID, resolve_tokenizer_path
from clickloom.workspace import checkpoint_root
from tests.llm.corpus import generate_text, collect_sorted_rows

JUNK_DOC_IDS = range(20, 30)
EXACT_COPY, NEAR_COPY = 30, 31


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    texts = {
        n: generate_text(rng, 60).replace(" ", "$$$ " if n in JUNK_DOC_IDS else " ")
        for n in range(30)
    }
    texts[1] = generate_text(rng, 3000)
    return texts | {EXACT_COPY: texts[0].replace(" ", "  "), NEAR_COPY: texts[1] + " "}


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('corpus')}/documents"
    rows = [
        (n, text, "en", "bad" if n in JUNK_DOC_IDS else "good", len(text))
        for n, text in texts.items()
    ]
    spark.createDataFrame(rows, TABLES["documents"]).coalesce(2).write.parquet(path)
    return path


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output from ``tmp_path/<command>``."""

    def run_command(command_line: str):
        output_path = f"{tmp_path}/{command_line.split()[0]}"
        name, options, _ = parse(
            [*command_line.split(), "--output", output_path], PROGRAM
        )
        PROGRAM.commands[name](spark, **options)
        return spark.read.parquet(output_path)

    return run_command


def collect_doc_ids(df) -> set[int]:
    return {row.doc_id for row in df.collect()}


@pytest.mark.parametrize(
    ("command", "dropped"),
    [
        ("drop-exact-copies", {EXACT_COPY}),
        ("drop-near-copies", {EXACT_COPY, NEAR_COPY}),
        ("cut-repeats --window 50 --anchor-words 20", {EXACT_COPY, NEAR_COPY}),
    ],
)
def test_dedup_commands_drop_duplicates_and_clean_up_checkpoints(
    spark, run, texts, docs, command, dropped
):
    checkpoints_before = filesystem.glob(spark, f"{checkpoint_root(spark)}/*/*")
    assert collect_doc_ids(run(f"{command} --source {docs}")) == texts.keys() - dropped
    assert filesystem.glob(spark, f"{checkpoint_root(spark)}/*/*") == checkpoints_before


def test_saved_model_filters_unlabelled_documents(spark, run, texts, docs, tmp_path):
    labels = [(n, int(n not in JUNK_DOC_IDS), 0) for n in texts if n % 3]
    spark.createDataFrame(labels, TABLES["labels"]).write.parquet(f"{tmp_path}/labels")
    run(f"train-quality-model --source {docs} --labels {tmp_path}/labels")
    filtered_df = run(
        f"filter-by-quality --source {docs} --model {tmp_path}/train-quality-model"
    )
    assert collect_doc_ids(filtered_df) == texts.keys() - JUNK_DOC_IDS


def test_quality_rules_block_low_quality_host(run, docs):
    assert collect_doc_ids(
        run(f"apply-quality-rules --source {docs}").filter("NOT kept")
    ) == set(JUNK_DOC_IDS)


def test_classifies_urls_with_listed_and_mined_rules(spark, run, tmp_path):
    hosts = {"casino.test": True, "news.test": False, "casino.example": True}
    pages = [(f"http://{host}/a", blocked) for host, blocked in hosts.items()] * 10
    spark.createDataFrame(pages, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/pages"
    )
    (tmp_path / "list").write_text("allow casino.example\n")
    run(f"mine-url-rules --source {tmp_path}/pages")
    rule_args = f"--listed {tmp_path}/list --mined {tmp_path}/mine-url-rules"
    verdicts_df = run(f"judge-urls --source {tmp_path}/pages {rule_args}")
    assert collect_sorted_rows(verdicts_df.select("host", "verdict").distinct()) == [
        ("casino.example", "allow"),
        ("casino.test", "block"),
        ("news.test", "allow"),
    ]


def test_packed_sequences_match_token_counts(run, texts, docs):
    common_args = (
        f"--source {docs} --tokenizer {resolve_tokenizer_path(WORD_TOKENIZER)}"
    )
    total_tokens = sum(
        row.n_tokens for row in run(f"count-tokens {common_args}").collect()
    )
    sequences = run(
        f"pack {common_args} --end-id 49407 --pad-id 49406 --max-tokens 512"
    ).collect()
    ids = np.frombuffer(b"".join(row.ids for row in sequences), TOKEN_ID)
    assert (np.sum(ids < 49406), np.sum(ids == 49407)) == (total_tokens, len(texts))


def test_encode_and_decode_commands_round_trip(run, texts, docs, tmp_path):
    tokenizer_arg = f"--tokenizer {resolve_tokenizer_path(BYTE_RANKS)}"
    run(f"encode --source {docs} {tokenizer_arg}")
    decoded_df = run(f"decode --source {tmp_path}/encode {tokenizer_arg}")
    assert (
        dict(collect_sorted_rows(decoded_df.select("doc_id", "decoded_text"))) == texts
    )


def test_formats_chats_and_does_not_overwrite_output(spark, run, tmp_path):
    turns = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")]
    spark.createDataFrame(turns, TABLES["conversations"]).write.parquet(
        f"{tmp_path}/turns"
    )
    command_line = f"format-chats --source {tmp_path}/turns --tokenizer {resolve_tokenizer_path(CHAT_TOKENIZER)}"
    [conversation] = run(command_line).collect()
    assert conversation.text.endswith("Hi</s>") and sum(conversation.loss_mask) == 1
    with pytest.raises(FileExistsError):
        run(command_line)
