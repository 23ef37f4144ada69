"""Tests for state lookup cost and layer compaction in outputs with a long version history."""

import shutil
from pathlib import Path

import pytest

from growthcast.sources import outputs
from growthcast.sources.layers import LayerStore, select_layers_to_compact
from growthcast.sources.outputs import VersionedOutput, Version


def add_numbered_layer(store: LayerStore, number: int) -> None:
    """Add a layer whose directory contains a single empty file named after `number`."""

    def create_files(names: list[str], folder: str) -> None:
        Path(folder).mkdir(parents=True)
        for name in names:
            Path(folder, name).touch(exist_ok=False)

    store.add(
        store.output.settled(),
        str(number),
        write=lambda folder: create_files([str(number)], folder),
        merge=lambda layers, folder: create_files(
            list(map(str, read_layer_numbers(layers))), folder
        ),
    )


def read_layer_numbers(layers: list[Version]) -> list[int]:
    return sorted(
        int(file.name) for layer in layers for file in Path(layer.path).iterdir()
    )


def digit_sum(number: int, base: int) -> int:
    return number and number % base + digit_sum(number // base, base)


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_compacted_layer_count_equals_digit_sum_of_upsert_count(fan_in):
    layers = []
    for upsert_count in range(1, 5000):
        next_version = layers[-1].number + 1 if layers else 1
        layers.append(Version(next_version, f"upsert-{upsert_count}", ""))
        if layers_to_compact := select_layers_to_compact(layers, fan_in):
            del layers[-len(layers_to_compact) :]
            start_version = layers[-1].number + 1 if layers else 1
            layers.append(
                Version(next_version + 1, f"merged-since-{start_version}", "")
            )
        assert len(layers) == digit_sum(upsert_count, fan_in)


def test_state_lookup_avoids_listing_or_scanning_full_history(
    spark, tmp_path, monkeypatch
):
    output = VersionedOutput(spark, str(tmp_path))
    writer = LayerStore(output, fan_in=4)
    add_numbered_layer(writer, 0)
    monkeypatch.delattr(outputs, "list_names")
    for number in range(1, 130):
        add_numbered_layer(writer, number)

    accessed_paths = []

    def spy_on(func):
        return lambda spark, path: accessed_paths.append(path) or func(spark, path)

    monkeypatch.setattr(outputs, "exists", spy_on(outputs.exists))
    monkeypatch.setattr(outputs, "read_text", spy_on(outputs.read_text))
    reader = LayerStore(output)
    assert read_layer_numbers(reader.live(output.latest())) == list(range(130))
    assert reader.has_applied("0") and not reader.has_applied("130")
    assert len(accessed_paths) < 30


def test_writes_apply_exactly_once_across_fan_in_changes_and_expiration(
    spark, tmp_path
):
    output = VersionedOutput(spark, str(tmp_path))
    writers = [LayerStore(output, fan_in) for fan_in in (5, 2, 3)]
    for number in range(40):
        writer = writers[number // 7 % 3]
        add_numbered_layer(writer, number)
        writer.expire(grace=0)
        assert read_layer_numbers(LayerStore(output).live(output.latest())) == list(
            range(number + 1)
        )
    assert len(list(tmp_path.glob("data/*"))) < len(output.versions()) / 2


def test_write_interrupted_between_markers_is_not_applied_twice(
    spark, tmp_path, monkeypatch
):
    store = LayerStore(VersionedOutput(spark, str(tmp_path)))
    original_create_marker = outputs.create_marker

    def fail_on_label_marker(spark, path: str) -> None:
        if "/labels/" in path:
            raise InterruptedError
        original_create_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "create_marker", fail_on_label_marker)
        add_numbered_layer(store, 7)
    assert store.output.settled().number == 1 and store.has_applied("7")


@pytest.mark.parametrize("absent", [["labels"], ["labels", "claims"]])
def test_output_without_claims_or_labels_supports_reads_and_appends(
    spark, tmp_path, absent
):
    source_store = LayerStore(VersionedOutput(spark, f"{tmp_path}/whole"), fan_in=2)
    for number in range(3):
        add_numbered_layer(source_store, number)
    shutil.copytree(
        source_store.output.root,
        tmp_path / "bare",
        ignore=shutil.ignore_patterns(*absent),
    )
    store = LayerStore(VersionedOutput(spark, f"{tmp_path}/bare"), fan_in=2)
    for number in range(3, 6):
        assert read_layer_numbers(store.live(store.output.latest())) == list(
            range(number)
        )
        add_numbered_layer(store, number)
    assert all(store.has_applied(str(number)) for number in range(6))
