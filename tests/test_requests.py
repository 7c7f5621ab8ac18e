import json
import math
import re

import pytest

from conftest import tables
from riskflow.plans import scoring
from riskflow.sources.tables import read_table

DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _reject(value):
    raise ValueError(value)


def expected_reason(body, width):
    """The validation rules written out directly over Python's strict JSON parser."""
    if body is None or body.strip() == "":
        return "malformed", None, None
    try:
        obj = json.loads(body, parse_constant=_reject)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    cid = obj.get("client_id")
    ok = False
    if isinstance(cid, bool) or cid is None:
        ok = False
    elif isinstance(cid, int):
        ok = -2 ** 63 <= cid < 2 ** 63
    elif isinstance(cid, float):
        ok = math.isfinite(cid) and cid == int(cid) and -2 ** 63 <= int(cid) < 2 ** 63
        cid = int(cid) if ok else None
    elif isinstance(cid, str):
        ok = bool(re.fullmatch(r"[0-9]+", cid)) and int(cid) < 2 ** 63
        cid = int(cid) if ok else None
    if not ok:
        return "bad_client_id", None, None
    feats = obj.get("features")
    if not isinstance(feats, list):
        return "bad_features", None, None
    values = []
    for v in feats:
        if isinstance(v, bool) or v is None:
            return "bad_features", None, None
        if isinstance(v, (int, float)):
            values.append(float(v))
        elif isinstance(v, str) and DECIMAL.match(v):
            values.append(float(v))
        else:
            return "bad_features", None, None
    if len(values) != width:
        return "wrong_width", None, None
    return None, int(cid), values


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_validation_matches_written_out_rules(spark, sf):
    d = tables(sf)
    width = len(scoring.production_model(spark, d).feature_names)
    bodies = {r["request_id"]: r["body"] for r in read_table(spark, d, "score_requests").collect()}
    got = {r["request_id"]: r for r in scoring.validate_requests(spark, d).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        reason, cid, values = expected_reason(body, width)
        r = got[rid]
        assert r["reason"] == reason, (rid, body[:120] if body else body)
        assert r["client_id"] == cid
        if values is not None:
            assert r["features"] == pytest.approx(values)
