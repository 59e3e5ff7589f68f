"""Run a job by name: ``python -m rimelake JOB [parameters]``."""

import sys

from rimelake.jobs.catalog import main

if __name__ == "__main__":
    sys.exit(main())
