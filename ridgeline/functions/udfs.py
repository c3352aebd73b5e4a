"""User-defined functions, all Arrow-batched (pandas) rather than per row.

These are for logic with no native Spark expression.  Each one processes a
whole Arrow batch per call; nothing here imports from this package inside
the function bodies, so executors need only pandas and numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.IntegerType())
def add_ints(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sum of two integer columns, NULL when either is NULL."""
    return (a.astype("Int64") + b.astype("Int64")).astype("Int32")


@F.pandas_udf(T.DoubleType())
def population_stddev(values: pd.Series) -> float:
    """Grouped-aggregate population deviation: divide by n; 0.0 for one value.

    A grouped-aggregate pandas UDF receives a whole group in one call, so it
    suits bounded groups only; ``operators.stats.collected_moments`` is the
    form that scales to any group size.
    """
    v = values.dropna().astype("float64")
    if len(v) == 0:
        return None
    return float(((v - v.mean()) ** 2).mean() ** 0.5)


def row_uuid() -> Column:
    """A fresh random UUID per row (native, no Python)."""
    return F.uuid()


FETCH_SCHEMA = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _fetcher(url_col: str, timeout: float, max_bytes: int, schemes: tuple[str, ...]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.parse
        import urllib.request

        for pdf in batches:
            contents, errors = [], []
            for url in pdf[url_col]:
                if url is None:
                    contents.append(None)
                    errors.append("missing url")
                    continue
                scheme = urllib.parse.urlparse(url).scheme.lower()
                if scheme not in schemes:
                    contents.append(None)
                    errors.append(f"scheme not allowed: {scheme or 'none'}")
                    continue
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        body = resp.read(max_bytes + 1)
                    if len(body) > max_bytes:
                        contents.append(None)
                        errors.append(f"larger than {max_bytes} bytes")
                    else:
                        contents.append(body.decode("utf-8", errors="replace"))
                        errors.append(None)
                except Exception as exc:  # each row records its own failure
                    contents.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}"[:500])
            out = pdf.copy()
            out["content"] = contents
            out["error"] = errors
            yield out
    return fetch


def fetch_urls(df: DataFrame, url_col: str = "url", timeout: float = 10.0,
               max_bytes: int = 1 << 20,
               schemes: tuple[str, ...] = ("http", "https", "file")) -> DataFrame:
    """Add ``content`` (UTF-8 body) and ``error`` for each row's URL.

    Runs on the executors, one Arrow batch at a time; a failing URL fills
    ``error`` for its row and never fails the job.  Time, size and URL
    scheme are capped.
    """
    schema = T.StructType(list(df.schema.fields) + list(FETCH_SCHEMA.fields))
    return df.mapInPandas(_fetcher(url_col, timeout, max_bytes, tuple(schemes)), schema)
