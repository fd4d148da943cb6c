"""Command-line interface.

Options come from flags or the command's section in a TOML file, with flags taking precedence. The
``[spark]`` section configures the Spark session, and ``[rules]`` sets the bot detection thresholds.
"""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import get_args

from clickloom.cli.commands import COMMANDS, Command
from clickloom.settings import build_session


@dataclass(frozen=True)
class Program:
    """A CLI program and its subcommands."""

    name: str
    description: str
    commands: Mapping[str, Command]


CLICKLOOM = Program("clickloom", "Click sessions and bot detection.", COMMANDS)


def main(argv: Sequence[str] | None = None, program: Program = CLICKLOOM) -> None:
    """Run the command specified in ``argv``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    name, options, spark_conf = parse(argv, program)
    program.commands[name](
        build_session(f"{program.name} {name}", spark_conf), **options
    )


def parse(
    argv: Sequence[str] | None, program: Program = CLICKLOOM
) -> tuple[str, dict, dict]:
    """Parse ``argv`` and return the command name, its options and the Spark configuration."""
    parser = _build_parser(program)
    flags = vars(parser.parse_args(argv))
    name = flags.pop("command")
    config_path = flags.pop("config", None)
    config = (
        tomllib.loads(config_path.read_text(encoding="utf-8")) if config_path else {}
    )
    options = {**config.get(name, {}), **flags}

    supported_options = program.commands[name].options()
    if unknown := sorted(options.keys() - supported_options.keys()):
        parser.error(f"{name} has no option {', '.join(unknown)}")
    required = [
        key
        for key, option in supported_options.items()
        if option.default is option.empty
    ]
    if missing := [_flag(key) for key in required if key not in options]:
        parser.error(f"{name} needs {', '.join(missing)}")

    if rules_param := inspect.signature(program.commands[name].function).parameters.get(
        "rules"
    ):
        options["rules"] = replace(rules_param.default, **config.get("rules", {}))
    return name, options, config.get("spark", {})


def _build_parser(program: Program) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program.name, description=program.description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in program.commands.items():
        description = command.description()
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("--config", type=Path, help="a TOML file with options")
        for key, option in command.options().items():
            option_type = (get_args(option.annotation) or [option.annotation])[0]
            help_text = (
                "required"
                if option.default is option.empty
                else f"default: {option.default}"
            )
            kwargs = (
                {"action": "store_true"}
                if option_type is bool
                else {"type": option_type}
            )
            subparser.add_argument(_flag(key), help=help_text, **kwargs)
    return parser


def _flag(key: str) -> str:
    return f"--{key.replace('_', '-')}"
