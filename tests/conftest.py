import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from starforge.session import build_session

    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "local[4]",
        app_name="starforge-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "starforge.warehouse.dir": str(warehouse),
            "spark.sql.warehouse.dir": str(warehouse / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")
