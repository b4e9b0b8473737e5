"""Keyed document fetches run on the executors.

Each distinct key is fetched once, by the task that owns it; the partition
count caps the number of concurrent requests.  Failures (timeouts, HTTP
errors, refused connections) come back as rows with an ``error`` instead of
failing the job.  A retried task fetches its keys again, so callers land
the raw bodies once (see :func:`quarry.sources.sinks.publish`) and parse the
landed copy, never the live response.
"""

from __future__ import annotations

import datetime as dt
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import url_path_segment

FETCH_SCHEMA = "key string, url string, body string, error string, fetched_at timestamp"


def http_transport(url: str, timeout: float, headers: dict) -> str:
    """GET ``url`` and return its body as text.  ``timeout`` bounds both
    connecting and each read."""
    request = urllib.request.Request(url, headers=headers or {})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        charset = response.headers.get_content_charset() or "utf-8"
        return response.read().decode(charset, errors="replace")


def fetch_documents(
    keys: DataFrame,
    key_col: str,
    base_url: str,
    timeout: float = 5.0,
    headers: dict | None = None,
    concurrency: int | None = None,
    transport=http_transport,
) -> DataFrame:
    """Fetch ``base_url/<key>`` once per distinct non-null key.

    Returns ``key, url, body, error, fetched_at``.  ``concurrency`` sets the
    number of fetching tasks (default: the cluster's parallelism); ``transport(url, timeout, headers)`` does one
    request (the default is plain HTTP(S) with the given timeout).
    """
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(
        F.col("key").isNotNull() & (F.col("key") != "")
    ).distinct()
    urls = distinct.withColumn(
        "url", F.concat(F.lit(base_url.rstrip("/") + "/"), url_path_segment(F.col("key")))
    )
    # By number, so that adaptive execution does not merge the keys into a few slow tasks.
    urls = urls.repartition(concurrency or keys.sparkSession.sparkContext.defaultParallelism, "key")
    hdrs = dict(headers or {})

    def fetch(batches):
        for batch in batches:
            bodies, errors, times = [], [], []
            for url in batch["url"]:
                try:
                    bodies.append(transport(url, timeout, hdrs))
                    errors.append(None)
                except Exception as exc:  # any failure becomes this key's error row
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                times.append(dt.datetime.now(dt.timezone.utc))
            yield pd.DataFrame({
                "key": batch["key"], "url": batch["url"], "body": bodies,
                "error": errors, "fetched_at": pd.to_datetime(times, utc=True),
            })

    return urls.mapInPandas(fetch, FETCH_SCHEMA)
