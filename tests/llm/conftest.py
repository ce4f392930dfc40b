import pytest

from tallyhouse.llm import personal_data, pieces


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="session")
def span_model(spark):
    return personal_data.default_model(spark)
