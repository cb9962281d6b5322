"""Rule counts over all baskets and per segment start from the same clean lines."""

from tillroll.plans import mine


def test_lines_are_cleaned_once(spark, monkeypatch):
    cleaned, given = [], []
    none_found = spark.createDataFrame([], mine.rl.ITEMSET_SCHEMA)
    monkeypatch.setattr(mine, "clean_lines", lambda *args: cleaned.append(object()) or cleaned[-1])
    monkeypatch.setattr(mine, "global_itemsets", lambda *args, clean=None: given.append(clean) or (none_found, 0))
    monkeypatch.setattr(mine, "segment_mining", lambda spark, tables_dir, clean=None: given.append(clean) or (None, []))
    assert [tuple(r) for r in mine.rule_counts(spark, "tables").collect()] == [("All", 0, 0, False)]
    assert len(cleaned) == 1 and given == cleaned * 2
