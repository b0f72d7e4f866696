"""Caches of the text operators in a worker process that serves one operator after another."""

from txnrisk.llm.common import PieceCache


def test_only_the_cache_in_use_keeps_results():
    computed = []
    lengths = PieceCache(lambda piece: computed.append(piece) or len(piece), 2)
    capitals = PieceCache(str.upper, 2)
    assert [lengths[p] for p in ("a", "bb", "ccc", "a")] == [1, 2, 3, 1]
    assert computed == ["a", "bb", "ccc"]
    assert capitals["a"] == "A"
    assert not lengths and not lengths.older
    assert lengths["bb"] == 2 and computed[-1] == "bb"
    assert not capitals
