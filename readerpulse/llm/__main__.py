from readerpulse.cli import main
from readerpulse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
