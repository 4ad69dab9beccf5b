"""Jobs leave what they reject where they are told to."""

from quarry.plans import models


def test_latest_models_are_merged_into_the_current_table(spark, data_dir, tmp_dir):
    d = f"{data_dir}/sf0.001"
    first = models.model_latest_by_name(spark, d, target=f"{tmp_dir}/a")
    again = models.model_latest_by_name(spark, d, current=f"{tmp_dir}/a", target=f"{tmp_dir}/b")
    assert sorted(first.collect()) == sorted(again.collect())
