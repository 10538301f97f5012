from contextlib import contextmanager
from itertools import count

import pytest
from hypothesis import HealthCheck, Phase, settings

from kerbflow.session import build_session
from kerbflow.sources.warehouse import Table, Warehouse
from tests.support import LARGE_DATA_SETTINGS, configured, write_tables

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            # Checksum files would double the small file writes that dominate test run time.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # No test runs long enough to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the code paths used for large data."""
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide a factory that writes lists of rows to a new input directory and returns its path."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"input{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject a failure just before the nth write to a table, and expect the block to raise it."""

    @contextmanager
    def inject_failure(table_name: str, write_number: int = 1):
        attempts, original_write = count(1), Table._write

        def failing_write(self, *args):
            if self.path.endswith(f"/{table_name}") and next(attempts) == write_number:
                raise InterruptedError("stopped by the test")
            return original_write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "_write", failing_write)
            yield

    return inject_failure
