import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.tables import create_dataframe, frame_row, values
from txnrisk.operators import splitting
from txnrisk.queries.preparation import stratified_folds
from txnrisk.sources.schemas import MODELLING_FRAME
from txnrisk.sources.warehouse import Warehouse


def test_split_assigns_earliest_rows_to_train_and_preserves_labels(spark):
    rows = [
        frame_row(f"t{day:02d}", f"2024-03-{day:02d} 12:00", is_fraud=day % 2)
        for day in range(1, 12)
    ]
    shuffled_df = create_dataframe(
        spark, MODELLING_FRAME, random.Random(0).sample(rows, len(rows))
    )

    train, test = (
        sorted(values(split_df, "transaction_id", "is_fraud"))
        for split_df in splitting.split_train_test(shuffled_df)
    )

    expected = [(row["transaction_id"], row["is_fraud"]) for row in rows]
    assert (train, test) == (expected[:8], expected[8:])


@pytest.mark.parametrize(
    ("ids", "train", "test"),
    [
        ("abcdefgggh", "abcdefgg", "gh"),
        ("aaaaa", "aaaa", "a"),
        ("a", "", "a"),
        ("", "", ""),
    ],
)
def test_splits_by_row_count_even_with_duplicates_at_boundary(
    strained, ids, train, test
):
    splits = splitting.split_train_test(
        create_dataframe(strained, MODELLING_FRAME, map(frame_row, ids))
    )

    assert [
        "".join(sorted(row.transaction_id for row in split_df.collect()))
        for split_df in splits
    ] == [train, test]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_stratified_folds_preserve_all_rows_and_balance_each_class(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)

    assignments = values(stratified_folds(spark, data_dir))

    modelling_df = Warehouse(spark, data_dir).modelling_frame
    assert sorted(row[:2] for row in assignments) == sorted(
        values(modelling_df, "transaction_id", "is_fraud")
    )
    for label in (0, 1):
        fold_sizes = Counter(
            fold for _, is_fraud, fold in assignments if is_fraud == label
        )
        assert fold_sizes.keys() == set(range(5))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        folds_per_id = Counter(
            txn_id for txn_id, is_fraud, _ in set(assignments) if is_fraud == label
        )
        assert sum(fold_count > 1 for fold_count in folds_per_id.values()) <= 4


def test_stratified_folds_depend_on_seed_but_not_partitioning(
    spark, strained, awkward_dir
):
    labels_df = Warehouse(strained, awkward_dir).modelling_frame.select(
        "transaction_id", "is_fraud"
    )
    repartitioned_df = labels_df.orderBy(F.desc("transaction_id")).repartition(7)

    baseline = sorted(values(stratified_folds(spark, awkward_dir)))

    assert (
        sorted(values(splitting.assign_stratified_folds(repartitioned_df))) == baseline
    )
    assert (
        sorted(values(splitting.assign_stratified_folds(labels_df, seed=1))) != baseline
    )
