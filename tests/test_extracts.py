import csv
import math
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from martworks.operators.combine import create_literal_df
from martworks.sources.csv_files import read_csv, write_csv
from tests.compare import assert_same_rows
from tests.made_up import NAMES


def test_edge_case_values_round_trip(spark, tmp_path):
    schema = (
        "text string, number double, day date, clock timestamp_ntz, instant timestamp"
    )
    # Synthetic edge-case strings.
    texts = (*NAMES, "\0", "\t", "\\N", "\ufeffmark", '"', '",', "\n", "\r\n", "a\n\nb")
    rows = [(text, None, None, None, None) for text in texts]
    rows += [
        (
            "NA",
            math.nan,
            date(1, 1, 1),
            datetime(1582, 10, 10),
            datetime(1970, 1, 1, tzinfo=UTC),
        ),
        (
            "x",
            -math.inf,
            date.max,
            datetime.max,
            datetime(2026, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
        ),
        ("y", 5e-324, None, None, None),
    ]
    df = create_literal_df(spark, rows, schema)
    write_csv(df, f"{tmp_path}/extract.csv")
    assert_same_rows(read_csv(spark, f"{tmp_path}/extract.csv", df.schema), df)


def test_output_is_compatible_with_standard_csv_reader(spark, tmp_path):
    names = [name for name in NAMES if name]
    df = create_literal_df(spark, [(name,) for name in names], "name string")
    write_csv(df.coalesce(1), f"{tmp_path}/extract.csv")
    (path,) = tmp_path.glob("extract.csv/*.csv")
    with open(path, encoding="utf-8", newline="") as file:
        assert [record["name"] for record in csv.DictReader(file)] == names
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, f"{tmp_path}/extract.csv")


# These files are intentionally malformed.
@pytest.mark.parametrize("text", ["a,b\n1,x\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_reading_malformed_csv_raises(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_output_with_wide_rows_is_split_to_respect_max_file_size(spark, tmp_path):
    df = spark.range(8000, numPartitions=1).selectExpr(
        "id", "repeat('é', 5000) AS `long text`"
    )
    write_csv(df, f"{tmp_path}/extract.csv")
    file_sizes = [path.stat().st_size for path in tmp_path.glob("extract.csv/*.csv")]
    assert len(file_sizes) == 2 and max(file_sizes) <= 64 * 1024 * 1024
    reloaded_df = read_csv(spark, f"{tmp_path}/extract.csv", df.schema)
    stats = reloaded_df.selectExpr(
        "count(DISTINCT id)", "sum(length(`long text`))"
    ).first()
    assert stats == (8000, 8000 * 5000)
