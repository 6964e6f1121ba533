"""The corpus reports on the command line: ``python -m hearthstat.llm REPORT --data-dir ...``."""

from hearthstat.cli import main
from hearthstat.llm.reports import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
