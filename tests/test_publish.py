from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from readerpulse.plans.publish import publish_all_reports
from readerpulse.sources.schemas import SchemaError


def test_schema_error_in_last_job_aborts_before_any_write(spark, tables, tmp_path):
    data_dir = tables()
    output_dir = tmp_path / "reports"
    pq.write_table(pa.table({"year": [2022]}), Path(data_dir, "forecast.parquet"))
    with pytest.raises(SchemaError, match="table forecast: column month is missing"):
        publish_all_reports(spark, data_dir, str(output_dir))
    assert not output_dir.exists()
