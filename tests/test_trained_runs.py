"""A trained run is reused only while the stored tables stay the same."""

from attrition.plans.modelling import input_version
from fixtures import edge_tables


def test_new_files_change_the_version(spark, tmp_path):
    for name, table in edge_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before = input_version(spark, str(tmp_path))
    assert before == input_version(spark, str(tmp_path))
    edge_tables(spark)["customers"].write.mode("append").parquet(f"{tmp_path}/customers.parquet")
    after = input_version(spark, str(tmp_path))
    assert after[0] != before[0] and after[1:] == before[1:]
