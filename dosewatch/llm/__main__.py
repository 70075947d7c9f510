"""`python -m dosewatch.llm JOB DATA_DIR`: run one corpus operator on the tables in a folder."""

from dosewatch import cli
from dosewatch.llm import jobs

cli.main(offered={job.__name__: job for job in jobs.ALL})
