"""Where the test tables lie."""

import os


def data(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
