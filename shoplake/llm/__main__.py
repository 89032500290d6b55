"""The reports of ``queries`` on the command line: ``python -m shoplake.llm <report> --data-dir ...``."""

from shoplake.cli import get_module_jobs, main
from shoplake.llm import queries

main(offered=get_module_jobs(queries))
