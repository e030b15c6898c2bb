"""Shared corpus directory fixtures."""

from __future__ import annotations

import pytest

from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    null_tables = {
        name: [(None,) * len(table[0])] * 2
        for name, table in make_edge_case_tables().items()
    }
    return write_corpus(tmp_path_factory.mktemp("null-corpus"), **null_tables)
