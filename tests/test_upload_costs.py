"""Test that the bronze file count per batch does not grow with the number of uploads."""

from __future__ import annotations

from pathlib import Path

from lendlake.months import REPORTING_MONTHS
from lendlake.plans.datamart import Datamart
from lendlake.sources.feeds import ATTRIBUTES
from lendlake.streaming import layers


def test_many_uploads_are_combined_into_few_bronze_files(spark, tmp_path, monkeypatch):
    # The customer profiles are synthetic.
    header = "customer_id,age,occupation,snapshot_date"
    months = REPORTING_MONTHS[:12]
    uploads = [
        (
            n,
            ATTRIBUTES.name,
            f"{n}.csv",
            f"{header}\nCUS_{n},30,Tutor,{months[n % 12]}\n",
        )
        for n in range(240)
    ]
    schema = "file_id long, feed string, file_name string, content string"
    in_dir = tmp_path / "in"
    spark.createDataFrame(uploads, schema).write.parquet(str(in_dir))
    monkeypatch.setattr(layers, "refresh_gold", lambda *_: [])
    mart = Datamart(spark, tmp_path / "mart")
    stream = layers.UploadMedallionStream(spark, f"{mart.root}/streams/uploads", mart)
    stream.catch_up(spark.readStream.schema(schema).parquet(str(in_dir)))
    bronze = mart.bronze(ATTRIBUTES)
    assert bronze.row_counts() == dict.fromkeys(months, 20)
    output_files = list(Path(bronze.root).glob("*/added-*"))
    assert 12 <= len(output_files) < 12 + spark.sparkContext.defaultParallelism
