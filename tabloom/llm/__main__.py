"""``python -m tabloom.llm`` lists the corpus jobs, and ``python -m tabloom.llm JOB DATA_DIR`` runs one."""

from tabloom.cli import main
from tabloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
