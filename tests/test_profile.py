"""The column profile equals a pandas computation over the collected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import types as T

from furrow.operators.profiling import profile
from furrow.plans.courses import cleaned_courses
from furrow.plans.crops import cleaned_crops
from tests.conftest import data_root


def text(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, T.BooleanType):
        return "true" if v else "false"
    if isinstance(dtype, T.FloatType):
        if math.isnan(v):
            return "nan"
        return np.format_float_positional(np.float32(v), unique=True, trim="0")
    if isinstance(dtype, T.DoubleType):
        return "nan" if math.isnan(v) else repr(float(v))
    if isinstance(dtype, dt.datetime) or isinstance(dtype, T.TimestampType):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def brute(df):
    rows = df.collect()
    out = []
    for i, field in enumerate(df.schema.fields):
        vals = [r[i] for r in rows]
        present = [v for v in vals if v is not None]
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            present = [0.0 if v == 0 else v for v in present]
        texts = [text(v, field.dataType) for v in present]
        counts = {}
        for t in texts:
            counts[t] = counts.get(t, 0) + 1
        if present:
            nan_free = [v for v in present if not (isinstance(v, float) and math.isnan(v))]
            has_nan = len(nan_free) < len(present)
            lo = text(min(nan_free), field.dataType) if nan_free else "nan"
            hi = "nan" if has_nan else text(max(nan_free), field.dataType)
            top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        else:
            lo = hi = None
            top = (None, 0)
        out.append(
            (field.name, field.dataType.simpleString(), len(vals), len(vals) - len(present), len(counts), lo, hi, *top)
        )
    return out


@pytest.mark.parametrize("loader", [cleaned_courses, cleaned_crops], ids=["courses", "crops"])
def test_profile_matches_brute_force(spark, loader):
    df = loader(spark, f"{data_root()}/odd")
    got = [tuple(r) for r in profile(df).collect()]
    assert got == brute(df)


def test_all_null_and_empty_columns(spark):
    df = spark.createDataFrame([(None, 1.5), (None, 1.5), (None, -0.0)], "a string, b double")
    got = {r.column_name: tuple(r)[1:] for r in profile(df).collect()}
    assert got["a"] == ("string", 3, 3, 0, None, None, None, 0)
    assert got["b"] == ("double", 3, 0, 2, "0.0", "1.5", "1.5", 2)
    empty = spark.createDataFrame([], "a string")
    assert [tuple(r) for r in profile(empty).collect()] == [("a", "string", 0, 0, 0, None, None, None, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, scale):
    from furrow.plans import courses, crops
    from tests.compare import assert_same

    root = f"{data_root()}/{scale}"
    assert_same(courses.course_profile_job(spark, root), root, courses.COURSE_PROFILE_SQL, ["column_name"])
    assert_same(crops.crop_profile_job(spark, root), root, crops.CROP_PROFILE_SQL, ["column_name"])
