import os

import pytest


@pytest.fixture(autouse=True, scope="session")
def _modules_for_tasks():
    """Tasks import this library, so their Python needs its folder too."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
