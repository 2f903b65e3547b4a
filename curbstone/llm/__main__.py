"""CLI for ``python -m curbstone.llm list`` and ``python -m curbstone.llm run JOB DATA_DIR``."""

from curbstone.cli import main
from curbstone.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
