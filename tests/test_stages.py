"""Tests for chained stage jobs and the global (unsegmented) model."""

from pathlib import Path

import numpy as np
import pytest

from segscore.plans import (
    common_sql,
    encoding,
    global_model,
    information,
    regression,
    stages,
)
from segscore.sources.students import FEATURES
from segscore.sources.tables import MissingColumnsError, read_table
from tests import brute_force, odd_tables
from tests.comparing import as_tuples, sql_to_pandas


@pytest.fixture(scope="module")
def chained(spark, odd_dir, tmp_path_factory):
    output = tmp_path_factory.mktemp("stages")
    return stages.train_stage_by_stage(spark, odd_dir, str(output)).toPandas(), output


def test_chained_stages_match_dense_reference_per_segment(chained, odd_dir):
    actual = chained[0]
    cleaned = sql_to_pandas(common_sql.CLEANED, odd_dir)
    rows = cleaned.merge(actual, validate="1:1")
    assert len(rows) == len(cleaned) == len(actual)
    for _, group in rows.groupby("segment"):
        matrix = (
            brute_force.one_hot_encode(group, group, FEATURES)
            .drop(columns="Intercept")
            .sort_index(axis=1)
        )
        assert [*map(list, group["variable_names"])] == [
            list(matrix.columns[row > 0]) for row in matrix.to_numpy()
        ]
        shares = [
            matrix[group["completed"].to_numpy() == label].mean().replace(0, 0.0001)
            for label in (1, 0)
        ]
        assert np.allclose(group["woe_sum"], matrix @ np.log(shares[0] / shares[1]))
        assert (
            np.abs(
                group["lr_proba"] - brute_force.fit_and_score(group, group, FEATURES)
            ).max()
            < 1e-4
        )


def test_stage_rerun_writes_consistent_tables_to_its_own_directory_only(spark, chained):
    output: Path = chained[1]
    summary = information.information_value_report(
        spark, f"{output}/segmentation", f"{output}/information"
    )
    assert [path.parent.name for path in output.glob("*/v000002")] == ["information"]

    first_run = f"{output}/information/v000001"
    details, top = (
        read_table(spark, first_run, name)
        for name in ("variable_details", "top_features")
    )
    assert as_tuples(top, "segment", "place", "feature") == as_tuples(
        summary, "segment", "place", "feature"
    )
    iv_totals = {
        row[:2]: row[2]
        for row in details.groupBy("segment", "feature").sum("iv_part").collect()
    }
    assert iv_totals == pytest.approx(
        {(row.segment, row.feature): row.iv for row in summary.collect()}
    )


def test_stage_error_names_missing_table_or_column(spark, chained, tmp_path):
    with pytest.raises(FileNotFoundError, match="split_cohort or segmented or matrix"):
        regression.group_logistic_fit(spark, f"{chained[1]}/cleaning")
    segmented = read_table(spark, f"{chained[1]}/segmentation", "segmented")
    segmented.drop("age").write.parquet(f"{tmp_path}/segmented.parquet")
    with pytest.raises(MissingColumnsError, match="age"):
        encoding.transform_groups(spark, str(tmp_path))


def test_stacked_matrix_and_variables_match_flags(spark, chained, tmp_path):
    encoding_dir = f"{chained[1]}/encoding"
    flags = dict(
        as_tuples(
            encoding.single_model_matrix(spark, encoding_dir, str(tmp_path)),
            "member_id",
            "flags",
        )
    )
    variables = read_table(spark, str(tmp_path), "stacked_variables")
    names = [name for _, name in as_tuples(variables, "position", "variable_name")]
    assert names == sorted(
        {
            name
            for (name,) in as_tuples(
                read_table(spark, encoding_dir, "variables"), "variable_name"
            )
        }
    )
    expected = dict(zip(chained[0]["enrolment_id"], chained[0]["variable_names"]))
    for member_id, indices in as_tuples(
        read_table(spark, str(tmp_path), "stacked_matrix"), "member_id", "hot_positions"
    ):
        assert [names[i] for i in indices] == list(expected.pop(member_id))
        assert np.flatnonzero(flags[member_id]).tolist() == indices
    assert not expected


def test_global_risk_list_matches_dense_fit(spark, odd_dir, tmp_path):
    actual = global_model.global_model_risk_list(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    labelled = sql_to_pandas(common_sql.LABELLED, odd_dir)
    applications = sql_to_pandas(common_sql.DISTINCT_APPLICATIONS, odd_dir)
    rows = applications.merge(
        actual.drop(columns="cust_id"), validate="1:1"
    ).sort_values(["lr_proba", "enrolment_id"])
    assert rows["place"].tolist() == list(range(1, len(applications) + 1))
    assert (
        np.abs(
            rows["lr_proba"] - brute_force.fit_and_score(labelled, rows, FEATURES)
        ).max()
        < 1e-4
    )

    grid = np.arange(10, 90) / 100
    completed = labelled["completed"].to_numpy(bool)
    predictions = (
        brute_force.fit_and_score(labelled, labelled, FEATURES) >= grid[:, None]
    )
    best_threshold = grid[
        np.argmax(
            (predictions & completed).sum(axis=1)
            / (predictions.sum(axis=1) + completed.sum())
        )
    ]
    assert (rows["threshold"] == best_threshold).all() and (
        rows["prediction"] == (rows["lr_proba"] >= best_threshold)
    ).all()
    assert read_table(spark, f"{tmp_path}/counselling", "risk_list").count() == len(
        rows
    )


def test_risk_list_is_empty_for_single_class_training_data(spark, tmp_path):
    tables = odd_tables.build()
    tables["enrolments"] = [
        row for row in tables["enrolments"] if row["service_status"] != "Quit"
    ]
    assert (
        global_model.global_model_risk_list(
            spark, odd_tables.write(tables, tmp_path)
        ).collect()
        == []
    )


def test_chained_stages_resolve_variable_names_after_join(spark, odd_dir, capsys):
    result = stages.train_stage_by_stage(spark, odd_dir)
    tree_columns = ["enrolment_id", "completed", "leaf_id", "dt_proba", "segment"]
    assert result.columns == [*tree_columns, "variable_names", "woe_sum", "lr_proba"]
    result.explain()
    above_join, _, below_join = capsys.readouterr().out.partition("Join")
    assert (
        "variable_names" in above_join
        and "hot_positions" in below_join
        and "variable_names" not in below_join
    )
