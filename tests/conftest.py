import os

import pytest

from lakeloom.session import local_session

TABLES = ["payment_records", "station_snapshots", "crm_contacts", "shop_a_customers", "shop_b_customers",
          "shop_a_products", "shop_b_products", "shop_a_changes", "shop_b_changes"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8, app="lakeloom-tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
