from pathlib import Path

import pytest

from rinkhouse.sources.scratch import materialize, materialize_with_cleanup
from tests.support import get_input_files, to_sorted_tuples


def test_cleanup_removes_intermediate_files_and_keeps_result(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def track_input_files(df):
        intermediate_files.extend(get_input_files(df))
        return df

    def build():
        doubled_df = materialize_with_cleanup(
            spark,
            lambda: track_input_files(materialize(existing_df)).selectExpr(
                "2 * id AS id"
            ),
        )
        assert not any(map(Path.exists, intermediate_files))
        return track_input_files(
            materialize(track_input_files(doubled_df).union(existing_df))
        )

    assert to_sorted_tuples(materialize_with_cleanup(spark, build)) == [
        (0,),
        (0,),
        (1,),
        (2,),
        (2,),
        (4,),
    ]
    assert intermediate_files and not any(map(Path.exists, intermediate_files))
    assert to_sorted_tuples(existing_df) == [(0,), (1,), (2,)]


def test_failed_build_cleans_up_without_affecting_later_materializations(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(get_input_files(materialize(spark.range(3))))
        raise LookupError

    with pytest.raises(LookupError):
        materialize_with_cleanup(spark, build)
    assert to_sorted_tuples(materialize(spark.range(1))) == [(0,)]
    assert intermediate_files and not any(
        file.parents[1].exists() for file in intermediate_files
    )
