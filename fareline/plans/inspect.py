"""Plan inspection: the text of a DataFrame's plan, for checks and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

PYTHON_EVAL_NODES = ("BatchEvalPython", "ArrowEvalPython")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The plan as ``explain(mode)`` prints it, returned as a string."""
    jvm = df.sparkSession._jvm
    explain_mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    return df._jdf.queryExecution().explainString(explain_mode)


def pushed_filters(df: DataFrame) -> list[str]:
    """Filters the Parquet scans of ``df`` receive."""
    out: list[str] = []
    for line in plan_text(df).splitlines():
        if line.startswith("PushedFilters: ["):
            out += [f.strip() for f in line[len("PushedFilters: [") : -1].split(", ") if f.strip()]
    return out


def read_schemas(df: DataFrame) -> list[str]:
    """The column sets the scans of ``df`` read."""
    return [line[len("ReadSchema: ") :] for line in plan_text(df).splitlines() if line.startswith("ReadSchema: ")]


def has_python_evaluation(df: DataFrame) -> bool:
    """True when the plan leaves the JVM to evaluate a Python function row by row or in batches."""
    text = plan_text(df, "simple")
    return any(node in text for node in PYTHON_EVAL_NODES)
