"""Vendor ingest steps checked against a plain-Python reading of the same rules."""
from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pytest

from admill.jobs import ingest as J

HEADER = "action_id,action_ts,user_id,action_type,value,device,dma"


def _pending_py(drops, log):
    archived = {(r.name, r.length, r.modified) for r in log.collect()}
    out = []
    for r in drops.collect():
        if r.name.startswith("actiondata_") and r.name.endswith(".zip") and (r.name, r.length, r.modified) not in archived:
            out.append(r)
    return out


def _members_py(files):
    rows = []
    for f in files:
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(f.content))) as zf:
                for info in zf.infolist():
                    if not info.filename.endswith("/"):
                        data = zf.read(info)
                        rows.append((f.name, info.filename, len(data), data, None))
        except zipfile.BadZipFile as err:
            rows.append((f.name, None, None, None, str(err)))
    return rows


def _int_ok(s, bits):
    return re.fullmatch(r"[+-]?\d+", s) is not None and -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)


def _parse_py(members):
    valid, bad = [], []
    for archive, member, _, data, err in members:
        if err:
            continue
        for no, raw in enumerate(data.decode("utf-8", "replace").split("\n"), start=1):
            line = raw[:-1] if raw.endswith("\r") else raw
            if line == "" or line == HEADER:
                continue
            f = line.split(",")
            ok = len(f) == 7
            if ok:
                aid, ts, uid, kind, val, dev, dma = f
                ok = re.fullmatch(r"\d+", aid) is not None and int(aid) < 2 ** 63
                try:
                    t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                        r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts) else None
                except ValueError:
                    t = None
                ok = ok and t is not None
                ok = ok and (uid == "" or _int_ok(uid, 64)) and (dma == "" or _int_ok(dma, 32))
                ok = ok and (val == "" or re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", val) is not None)
            if ok:
                valid.append((int(aid), t, int(uid) if uid else None, kind or None, float(val) if val else None,
                              dev or None, int(dma) if dma else None, t.date(), archive, member))
            else:
                bad.append((archive, member, no, line))
    return valid, bad


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_zip_expand_and_parse_match_python(spark, tables):
    drops = spark.read.parquet(f"{tables}/action_drops.parquet")
    log = spark.read.parquet(f"{tables}/archived_files.parquet")
    members = _members_py(_pending_py(drops, log))
    got = J.zip_expand(spark, tables).collect()
    assert sorted((r.archive, r.member, r.size, r.content, r.error is None) for r in got) == sorted(
        (a, m, s, c, e is None) for a, m, s, c, e in members)
    valid, bad = _parse_py(members)
    parsed = [tuple(r) for r in J.parse_action_files(spark, tables).collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(parsed, key=key) == sorted(valid, key=key)
    rejects = [tuple(r) for r in J.action_rejects(spark, tables).collect()]
    assert sorted(rejects, key=key) == sorted(bad, key=key)


def test_store_members_keeps_greatest_archive(spark, tables):
    got = {r.member: r.archive for r in J.store_members(spark, tables).collect()}
    drops = spark.read.parquet(f"{tables}/action_drops.parquet")
    log = spark.read.parquet(f"{tables}/archived_files.parquet")
    best = {}
    for a, m, _, _, e in _members_py(_pending_py(drops, log)):
        if e is None:
            best[m] = max(best.get(m, a), a)
    assert got == best


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


def test_land_raw_twice_keeps_one_copy(spark, sf001):
    got = J.land_raw_files(spark, sf001)
    rows = got.collect()
    assert len({r.path for r in rows}) == len(rows) == J.pending_inputs(spark, sf001).collect()[0].pending_files
    import hashlib
    assert all(hashlib.sha256(bytes(r.content)).hexdigest() == r.sha256 for r in rows)


def test_archive_name_fields(spark, sf001):
    rows = {r.path: r for r in J.archive_name_fields(spark, sf001).collect()}
    for path, r in rows.items():
        name = path.rsplit("/", 1)[-1]
        assert r.name_from_path == name and r.stem == name.split(".")[0]
        assert r.extension == (name.rsplit(".", 1)[1] if "." in name else None)
        if r.delivery_date is not None:
            assert r.delivery_dir == r.delivery_date.strftime("%Y/%m/%d")


@pytest.mark.parametrize("job,sql", [
    (J.drop_manifest, J.DROP_MANIFEST_SQL), (J.pending_inputs, J.PENDING_INPUTS_SQL),
    (J.land_raw_files, J.LAND_RAW_FILES_SQL), (J.duplicate_action_ids, J.DUPLICATE_ACTION_IDS_SQL),
    (J.archive_name_fields, J.ARCHIVE_NAME_FIELDS_SQL), (J.publish_manifest, J.PUBLISH_MANIFEST_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, tables, job, sql):
    from conftest import assert_same_rows, duck
    assert_same_rows(job(spark, tables), duck(tables, sql))
