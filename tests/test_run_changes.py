"""Changes between the runs of the training dataset."""

from __future__ import annotations

from recallgrid.operators.examples import dataset_run_changes


def test_texts_are_in_no_join(spark):
    runs = {1: ["a", "b", "b", None], 2: ["b", "c"], 5: ["a", "b"], 6: []}
    rows = [(f"2024-01-0{day} 00:00:00", text and f'{{"k":"{text}"}}', text) for day, texts in runs.items() for text in texts]
    examples = spark.createDataFrame(rows + [(None, "{}", "no time")], "at string, input_data string, output_text string") \
        .selectExpr("cast(at AS timestamp_ntz) AS created_at", "input_data", "output_text")
    changes = dataset_run_changes(examples)
    assert [(r["run_at"].day, *r[1:]) for r in changes.orderBy("run_at").collect()] == [(1, 3, 3, 0), (2, 2, 1, 2), (5, 2, 1, 1)]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and plan.count("Join") == 1
