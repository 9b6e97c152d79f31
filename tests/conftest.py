import os
import sys
import tempfile

import pytest

from wattline.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="wattline-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="wl-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
