from contextlib import contextmanager

import pytest


@contextmanager
def written_plans(spark):
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan_and_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(capture_plan_and_write))
        yield plans
