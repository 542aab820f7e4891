import pytest

from pulseloom.cli import build_parser
from pulseloom.jobs import all_jobs
from tests.support import values


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        build_parser(all_jobs()).parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())
