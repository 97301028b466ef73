"""Archive jobs against a brute-force reading with the standard library."""

from __future__ import annotations

import csv
import decimal
import io
import os
import re
import zipfile

import pandas as pd

from panelyze.plans import archives as jobs
from panelyze.sources import archives

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _brute_force(source: str):
    table = pd.read_parquet(os.path.join(source, "indicator_archives.parquet"))
    members, observations, notes = [], [], []
    for row in table.itertuples():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
            contents = {i.filename: archive.read(i) for i in archive.infolist()}
        except zipfile.BadZipFile:
            continue
        load_date = row.fetched_at.date()
        for name, data in contents.items():
            members.append((row.archive_id, name, load_date, len(data)))
            text = data.decode("utf-8-sig")
            lines = list(csv.reader(io.StringIO(text, newline="")))
            if name.startswith("API_"):
                at = next(i for i, r in enumerate(lines) if r and r[0] == "Country Name")
                header = lines[at]
                for rec in lines[at + 1:]:
                    if not rec:
                        continue
                    for label, cell in zip(header[4:], rec[4:]):
                        if label and NUMBER.fullmatch(cell.strip()):
                            value = decimal.Decimal(cell.strip()).quantize(decimal.Decimal("0.0001"),
                                                                          rounding=decimal.ROUND_HALF_UP)
                            observations.append((row.archive_id, *rec[:4], int(label), value, load_date))
            if name.startswith("Metadata_Country_"):
                notes.extend((row.archive_id, *rec[:5]) for rec in lines[1:] if rec)
    return members, observations, notes


def test_archive_jobs_match_brute_force(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    members, observations, notes = _brute_force(source)
    got_members = jobs.archive_member_landing(spark, source, scratch_dir).select(
        "archive_id", "member_name", "load_date", "bytes").collect()
    assert sorted(map(tuple, got_members)) == sorted(members)
    got_obs = jobs.archive_observation_load(spark, source, scratch_dir).collect()
    assert sorted(map(tuple, got_obs)) == sorted(observations)
    got_notes = jobs.archive_area_notes_load(spark, source, scratch_dir).select(
        "archive_id", "CountryCode", "Region", "IncomeGroup", "SpecialNotes", "TableName").collect()
    # The standard reader cannot tell a null from an empty string; compare as text.
    as_text = sorted(tuple("" if v is None else v for v in r) for r in got_notes)
    assert as_text == sorted(notes)


def test_landing_names_and_quarantine(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    rows = jobs.archive_member_landing(spark, source, scratch_dir).collect()
    for r in rows:
        stem = r["member_name"].split(".", 1)[0]
        assert r["landing_name"] == f"{stem}_gdp_mktp_cd_{r['load_date']:%Y%m%d}.csv".lower()
    quarantine = jobs.archive_table(spark, scratch_dir, "archive_quarantine").rows(jobs.BROKEN).collect()
    assert len(quarantine) >= 1 and all(q["error"] for q in quarantine)


def _zipped(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name + ".csv", text)
    return out.getvalue()


def test_bad_archives_and_records_fail_alone(spark, scratch_dir):
    # Made-up downloads: a sound one whose records test the quoting rules and one of them
    # has a field too many, one with damage inside its packed data, and one with bad text.
    head = '\ufeff"Data Source","x",\r\n\r\n"Country Name","Country Code","Indicator Name","Indicator Code","2019","2020",\r\n'
    good = '"A ""a"", b\r\nc","AAA","I","C","1","2.5",\r\n"B","BBB","I","C","","..",\r\n"B","BBB","I","C","1","2","3",\r\n'
    damaged = bytearray(_zipped(API_x=head + "".join(f'"N{i * i}","C","I","C","{i}","",\r\n' for i in range(500))))
    damaged[200:240] = bytes(40)
    contents = [_zipped(API_x=head + good), bytes(damaged), b"no archive"]
    frame = pd.DataFrame({"archive_id": range(3), "url": "u", "fetched_at": pd.Timestamp("2024-01-02"), "content": contents})
    spark.createDataFrame(frame, "archive_id long, url string, fetched_at timestamp_ntz, content binary").write.parquet(
        os.path.join(scratch_dir, "indicator_archives.parquet"))
    store = os.path.join(scratch_dir, "store")
    got = jobs.archive_observation_load(spark, scratch_dir, store).select("CountryName", "Year", "Value").collect()
    assert sorted(map(tuple, got)) == [('A "a", b\r\nc', 2019, 1), ('A "a", b\r\nc', 2020, decimal.Decimal("2.5"))]
    assert {r.archive_id for r in jobs.archive_table(spark, store, "archive_quarantine").rows(jobs.BROKEN).collect()} == {1, 2}
    refused = jobs.archive_table(spark, store, "archive_observations_quarantine").rows(jobs.REFUSED).collect()
    assert [(r.archive_id, r.fields[-1]) for r in refused] == [(0, "3")]


def test_csv_records_keep_null_apart_from_empty(spark):
    # Made-up CSV text: an unquoted empty field is null, a quoted one is not.
    members = spark.createDataFrame([(1, None, bytearray(b'a,b,c\r\n"",,x\r\n'), None, "m.csv")],
                                    "archive_id long, load_date date, content binary, error string, member_name string")
    assert [r.fields for r in archives.member_records(members, "m", "a").collect()] == [["", None, "x"]]
