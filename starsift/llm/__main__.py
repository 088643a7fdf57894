"""The corpus jobs on the command line: `python -m starsift.llm <job> <data folder> [options]`."""

import sys

from starsift.cli import main
from starsift.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
