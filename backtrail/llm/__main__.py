from backtrail.cli import discover_jobs, main
from backtrail.llm import jobs

main(jobs=discover_jobs([jobs]))
