"""Landed text files read from a folder and by path; all lines are made up for the tests."""

import pytest

from siteload.plans.ingest import LoadError, LoadTargets, audit_history, ingest_text_file
from siteload.schema import HEADER_LINE


def write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_a_file_is_loaded_by_its_path(spark, tmp_path):
    lines = [HEADER_LINE, *(f"{i},{i},site{i}.au,au" for i in range(1, 1000))]
    lines[700] = "x7,1,broken.au,au"
    path = write(tmp_path / "in", "_export [1].csv", "\r\n".join(lines) + "\r\n")
    lookup, deny = write(tmp_path / "in", "tld.csv", "au,Australia\n"), write(tmp_path / "in", "deny.csv", "net\n")
    targets = LoadTargets(str(tmp_path / "out"), site_table="text_sites", counts_table="text_counts")
    site = ingest_text_file(spark, path, lookup, deny, targets)
    assert site.count() == 998 and site.where("TLD_DESC = 'Australia'").count() == 998
    assert [tuple(r) for r in spark.table("text_counts").collect()] == [("au", 998)]
    bad = spark.read.parquet(targets.quarantine_path).first()
    assert (bad["uri"], bad["line_no"], bad["value"]) == (path, 701, lines[700])
    assert [(r["FileName"], r["RecordCount"]) for r in audit_history(spark, targets).collect()] == [(path, 998)]
    with pytest.raises(LoadError):
        ingest_text_file(spark, path + ".none", lookup, deny, targets)
    assert spark.table("text_sites").count() == 998 and audit_history(spark, targets).count() == 1
