import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from matchframe import schemas

MATCH_DDL = ("match_id bigint, league string, season int, date timestamp, home_team string, "
             "away_team string, home_goals int, away_goals int, home_xg double, away_xg double, "
             "is_result boolean, feed_fixture_id bigint, loaded_at timestamp")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchframe-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("matchframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The cluster's checkpoint folder is used when it names one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="matchframe-run-")


def day(n: int, hour: int = 15, second: int = 0) -> dt.datetime:
    """Kickoff ``n`` days after a fixed Saturday in the 2022 season."""
    return dt.datetime(2022, 9, 3, hour, 0, second) + dt.timedelta(days=n)


def plan_of(df) -> str:
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def make_matches(spark):
    """Match rows from (match_id, date, home, away, hg, ag[, hxg, axg])."""
    def build(rows):
        full = []
        for r in rows:
            mid, date, home, away, hg, ag = r[:6]
            hxg, axg = (r[6], r[7]) if len(r) > 6 else (None, None)
            full.append((mid, "L1", 2022, date, home, away, hg, ag, hxg, axg,
                         hg is not None, None, dt.datetime(2023, 6, 1)))
        return spark.createDataFrame(full, MATCH_DDL)
    return build


@pytest.fixture
def absences_schema():
    return schemas.PLAYER_ABSENCES
