import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from plantcast.session import build_session
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", "plantcast-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "10g", "spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()
