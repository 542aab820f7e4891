from pulseloom.cli import main
from pulseloom.jobs import get_module_jobs
from pulseloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
