"""``python -m citeplate.llm`` runs one of the corpus jobs."""

import sys

from citeplate import cli
from citeplate.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(cli.main(parser=cli.build_parser(JOBS, "citeplate.llm")))
