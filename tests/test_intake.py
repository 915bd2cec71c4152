"""Log files are taken in once each, with their lines as they are."""

import pytest

from logtables.plans.intake import log_folder_intake_job
from logtables.sources.keyed_tables import create_database


def test_each_file_is_taken_in_once(spark, tmp_path):
    table = f"{create_database(spark, 'intake')}.lines"
    landing = tmp_path / "landing"
    run = lambda: sorted(map(tuple, log_folder_intake_job(spark, str(landing), table, str(tmp_path / "state")).collect()))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run()
    # Made-up log text with every kind of line end, blank lines and repeats.
    (landing / "a b").mkdir(parents=True)
    (landing / "a b" / "1+1%.log").write_bytes(b"x\r\n\ny\rz\nx\n")
    first = [("a b/1+1%.log", line) for line in ("", "x", "x", "y", "z")]
    assert run() == first
    assert run() == first
    (landing / "b.log").write_bytes(b" x \xff")
    assert run() == first + [("b.log", " x �")]
