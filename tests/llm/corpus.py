"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Tokenizer edge cases: unusual whitespace, combining marks, multi-part characters, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two   words\n",
    "It's we'LL can't 'd 12345 3.14 a_b-c!!!",
    "ÀÉÎ İstanbul ΟΔΟΣ straße ǅ e\u0301 \u0301e ﬁn",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile\u200bzero",
    "日本語のテキスト 한국어 \u1100\u1161 مرحبا 👩‍👩‍👧 🙂🙂",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "nul\x00inside \x00 \ufffd \U00010d4a\U000323b0x \U0010ffff",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random words built from syllables."""
    syllables = "an re th on in ble tion er és kü".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_cols: str) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and constant ``extra_cols``."""
    schema = ", ".join(
        ["doc_id bigint", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    padded_rows = [(*row, *["extra"] * len(extra_cols)) for row in rows]
    return spark.createDataFrame(padded_rows, schema).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 40_000),
                *(generate_text(rng, 50) for _ in range(5)),
            ]
        )
    )
    return [*rows, rows[-1], (None, "a text without an id")]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return in_order(tuple(row) for row in df.collect())


def in_order(rows) -> list[tuple]:
    """Sort rows by ``repr``, which is null-safe."""
    return sorted(rows, key=repr)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
