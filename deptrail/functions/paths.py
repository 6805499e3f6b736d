"""Parse the file names the crawler and the archive downloader write."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `<owner>/<repo>/package_<epoch ms>_<commit>.json`; commit has no `/`, `_` or `.`.
SNAPSHOT_PATH = r"^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$"

# `<yyyy-MM-dd>-<H>.json.gz`, hour of one or two digits.
ARCHIVE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$"


def snapshot_key(path: Column) -> dict[str, Column]:
    """repo_id, time_ms, time and commit from a snapshot path (NULL when it does not parse)."""
    ok = path.rlike(SNAPSHOT_PATH)
    digits = F.regexp_extract(path, SNAPSHOT_PATH, 3)
    time_ms = F.when(ok, digits.try_cast("bigint"))
    ok = ok & time_ms.isNotNull()
    repo_id = F.when(ok, F.concat_ws("/", F.regexp_extract(path, SNAPSHOT_PATH, 1),
                                     F.regexp_extract(path, SNAPSHOT_PATH, 2)))
    return {
        "ok": ok,
        "repo_id": repo_id,
        "time_ms": F.when(ok, time_ms),
        "time": F.when(ok, F.floor(time_ms / F.lit(1000)).cast("bigint")),
        "commit": F.when(ok, F.regexp_extract(path, SNAPSHOT_PATH, 4)),
    }


def first_two_segments(path: Column) -> Column:
    """`owner/repo` from `owner/repo/<file>`."""
    return F.concat_ws("/", F.split_part(path, F.lit("/"), F.lit(1)),
                       F.split_part(path, F.lit("/"), F.lit(2)))


def archive_hour(file: Column) -> dict[str, Column]:
    """archive_date and archive_hour of a completed hourly archive; `ok` is false otherwise."""
    date_text = F.regexp_extract(file, ARCHIVE_NAME, 1)
    hour = F.regexp_extract(file, ARCHIVE_NAME, 2).try_cast("int")
    day = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd"))
    ok = file.rlike(ARCHIVE_NAME) & hour.between(0, 23) & day.isNotNull()
    return {
        "ok": ok,
        "archive_date": F.when(ok, F.to_date(date_text, "yyyy-MM-dd")),
        "archive_hour": F.when(ok, hour),
    }
