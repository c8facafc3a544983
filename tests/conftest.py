import datetime as dt

import pytest

from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = support.local_spark(str(tmp_path_factory.mktemp("spark")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return support.data_root()


def rows(spark, schema, records):
    """A DataFrame of ``records`` (dicts); absent fields are NULL."""
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def d(text):
    return dt.date.fromisoformat(text)
