from casemill.cli import find_jobs, main
from casemill.llm import jobs

main(jobs=find_jobs([jobs]))
