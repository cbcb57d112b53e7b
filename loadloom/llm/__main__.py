"""Run a corpus report from the command line: ``python -m loadloom.llm <job> <data folder>``."""

from loadloom.cli import get_module_jobs, main
from loadloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
