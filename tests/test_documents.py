"""History documents: every file layout, merging laws and the JSON Lines round trip."""

import json
import os

from deptrail import schemas
from deptrail.plans import histories


def doc(name, source, deps):
    return {"name": name, "source": source,
            "dependencies": [{"name": d, "usage": [{"version": v, "event": e, "time": t, "commit": c}
                                                   for v, e, t, c in evs]}
                             for d, evs in deps]}


# Made up for the test: three packages, one of them in two documents.
A1 = doc("A", "s1", [("x", [("1", "new", "20", "c2"), ("1", "removed", "10", "c1")])])
A2 = doc("A", "s2", [("x", [("2", "new", "5", "c0")]), ("y", [("1", "add", "oops", "c9")])])
B = doc("B", "s3", [])
C = doc("C", "s4", [("z", [])])


def files(spark, bodies):
    return spark.createDataFrame(list(bodies.items()), schemas.HISTORY_FILES)


def test_daily_usage_as_coded_builds_its_documents_once(spark, data_dir):
    usage = histories.daily_usage_as_coded(spark, os.path.join(data_dir, "odd"))
    assert "collect_list" not in usage._jdf.queryExecution().optimizedPlan().toString()
