import pytest

from rowmark import get_session
from rowmark.plans.sampling import MIN_BLOCK_ROWS_SETTING
from tests import awkward_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "rowmark-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


@pytest.fixture
def series(table):
    """Build a DataFrame with a typed ``value`` column and a zero-based ``idx``, preserving NaN."""
    return lambda dtype, *values: table(
        f"idx bigint, value {dtype}", *enumerate(values)
    )


@pytest.fixture
def tiny_blocks(spark):
    """Trigger hot-key and long-series handling on small inputs, and disable auto-broadcast joins."""
    with settings(
        spark, {MIN_BLOCK_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["whole", "divided"])
def any_blocks(request):
    """Run a test both with unsplit groups and with ``tiny_blocks``."""
    if request.param == "divided":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
