"""Entry point for ``python -m clickloom.llm`` and ``spark-submit``."""

from clickloom.cli import main
from clickloom.llm.commands import PROGRAM

if __name__ == "__main__":
    main(program=PROGRAM)
