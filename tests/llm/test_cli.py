"""End-to-end tests for the corpus CLI with Parquet input and output."""

import pandas as pd
import pytest

from lossloom.llm import cli
from lossloom.llm.queries import piece_model_path


def test_commands_chain_and_reject_existing_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    docs_path, deduped_path, tokens_path, decoded_path = (
        f"{tmp_path}/{name}" for name in "abcd"
    )
    pd.DataFrame({"doc_id": [1, 2], "text": ["menu\none", "Menu\ntwo"]}).to_parquet(
        docs_path
    )

    cli.main(["drop-common-lines", docs_path, deduped_path, "--min-documents", "2"])
    cli.main(["encode", deduped_path, tokens_path, "--model-path", piece_model_path()])
    cli.main(["decode", tokens_path, decoded_path, "--model-path", piece_model_path()])
    result = pd.read_parquet(decoded_path)
    assert sorted(result.kept_text) == ["one", "two"] and result.decoded.equals(
        result.text
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(["scan-licenses", docs_path, deduped_path])
