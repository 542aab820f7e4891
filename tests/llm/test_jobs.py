import pytest

from pulseloom.cli import build_parser
from pulseloom.jobs import get_module_jobs
from pulseloom.llm import jobs
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.support import append_table_file, records

JOBS = get_module_jobs(jobs)


@pytest.mark.parametrize("name", JOBS)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS):
        append_table_file(tmp_path, table, [])
    assert records(JOBS[name](spark, str(tmp_path))) == []


def test_settings_are_exposed_as_cli_options():
    argv = ["repeated_passages", "--data", "corpus", "--repeats-window", "50"]
    assert build_parser(JOBS).parse_args(argv).repeats_window == 50
