"""Round-trip tests for the file formats. All data is synthetic, including the corrupt files."""

import itertools
import json
from datetime import datetime
from importlib.util import find_spec

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.operators.images import validate_images
from assayer.plans.photos.pictures import photo_files_load
from assayer.runtime import literal_table
from assayer.sources import folders
from assayer.sources.codecs import decode_images
from assayer.sources.delimited import read_delimited, write_delimited
from assayer.sources.delivery import OutputWriter
from assayer.sources.images import PIXEL_LIMIT_SETTING, read_images
from assayer.sources.models import load_model
from assayer.sources.word_vectors import read_word_vectors, write_word_vectors
from tests.helpers import collect_sorted_tuples
from tests.pictures import (
    bmp,
    make_grey_jpeg,
    make_random_pixels,
    make_packed_png,
    make_palette_bmp,
    png,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    ";",
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "é😀",
    "None",
    "\0",
]
RARE_FORMATS = {
    "bits.png": make_packed_png([b"\xa0", b"\x40"], width=3, depth=1, colour=0),
    "deep.png": make_packed_png(
        [bytes([10, 10, 20, 20, 30, 30])], width=1, depth=16, colour=2
    ),
    "grey.jpg": make_grey_jpeg(),
    "palette.bmp": make_palette_bmp(bytes([0, 1, 1, 1]), [(1, 2, 3), (10, 20, 30)]),
}


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, separator):
    texts = [
        None,
        "x" * 100_000,
        *map("".join, itertools.product(EDGE_CASE_STRINGS, repeat=3)),
    ]
    rows = [
        (text, i, datetime(2021, 3, 28, 2, 30, 0, i), text)
        for i, text in enumerate(texts)
    ]
    df = literal_table(
        spark, rows, "first string, id int, moment timestamp_ntz, last string"
    )
    write_delimited(df, str(tmp_path / "csv"), separator)
    assert collect_sorted_tuples(
        read_delimited(spark, str(tmp_path / "csv"), separator, df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "windows.csv"
    path.write_bytes(b"\xef\xbb\xbfb,extra,a\r\nx,0,1\r\ny,0,oops\r\n")
    assert collect_sorted_tuples(
        read_delimited(spark, str(path), schema="a int, b string")
    ) == [
        (None, "y"),
        (1, "x"),
    ]
    assert read_delimited(spark, str(path)).dtypes[1] == ("extra", "int")
    with pytest.raises(ValueError, match="lacks the columns c"):
        read_delimited(spark, str(path), schema="a int, c int")


@pytest.mark.parametrize("last_text", ['a;"b"\r', "two\nlines"])
def test_large_csv_is_read_in_multiple_partitions(spark, tmp_path, setting, last_text):
    rows = [
        *((n, ["", None, f'"{n}", é '][n % 3]) for n in range(9999)),
        (9999, last_text),
    ]
    df = literal_table(spark, rows, "id int, text string")
    write_delimited(df.coalesce(1), str(tmp_path / "csv"))
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    loaded_df = read_delimited(spark, str(tmp_path / "csv"), schema=df.schema)
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert collect_sorted_tuples(loaded_df) == rows


def test_word_vector_round_trip_is_lossless(spark, tmp_path):
    values = np.float32([[1e-30, -0.1, 3e38], [1 / 3, 0, 7]]).tolist()
    df = literal_table(
        spark, zip(["Straße", "12"], values), "word string, vector array<float>"
    )
    write_word_vectors(df, str(tmp_path / "text"), 3)
    assert collect_sorted_tuples(
        read_word_vectors(spark, str(tmp_path / "text")).vectors
    ) == collect_sorted_tuples(df)


def test_output_writer_overwrites_only_its_own_outputs(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            OutputWriter(spark, str(tmp_path), "job")
            .table("own", spark.range(num_rows))
            .count()
            == num_rows
        )
    (tmp_path / "foreign").write_text("keep me")
    with pytest.raises(FileExistsError):
        OutputWriter(spark, str(tmp_path), "job").csv("foreign", spark.range(1))
    assert (tmp_path / "foreign").read_text() == "keep me"


def test_load_model_rejects_non_model_classes(spark, tmp_path):
    payload = {
        "kind": "object",
        "class": "subprocess.Popen",
        "fields": {"args": "true"},
    }
    (tmp_path / "model.json").write_text(json.dumps(payload))
    with pytest.raises(ValueError, match="not a model class"):
        load_model(spark, str(tmp_path))


def decode_image(content):
    return dict(decode_images([content])).get(0)


def test_decodes_mixed_size_images_in_one_batch():
    images = [
        make_random_pixels(height, width)
        for height in range(1, 20)
        for width in (1, 9, 12, 15, 70)
    ]
    decoded = dict(decode_images([b"junk", *map(png, images)]))
    assert len(decoded) == len(images)
    assert all(np.array_equal(decoded[i + 1], image) for i, image in enumerate(images))


@settings(deadline=None, database=None)
@given(st.integers(1, 12), st.integers(1, 12), st.integers(1, 4))
def test_images_decode_to_original_rgb_values(height, width, channels):
    pixels = make_random_pixels(height, width, channels)
    rgb = pixels[..., :3] if channels >= 3 else pixels[..., [0, 0, 0]]
    for content in (png(pixels), bmp(rgb), bmp(rgb, top_down=True)):
        np.testing.assert_array_equal(decode_image(content), rgb)
    palette = make_random_pixels(1, 256)[0]
    np.testing.assert_array_equal(
        decode_image(png(pixels[..., :1], palette)), palette[pixels[..., 0]]
    )


def test_truncated_or_corrupt_images_are_unreadable():
    for content in (png(make_random_pixels(4, 5)), bmp(make_random_pixels(4, 5))):
        assert all(decode_image(content[:end]) is None for end in range(len(content)))
    content = png(make_random_pixels(4, 5))
    for i in range(len(content)):
        assert (
            decode_image(content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :])
            is None
        )


def test_reads_image_folder_and_validates_against_manifest(spark, tmp_path):
    files = {
        "a+é b%20.png": png(make_random_pixels(2, 2)),
        "junk.png": b"junk",
        "c.gif": png(make_random_pixels(2, 2)),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    images_df = read_images(spark, str(tmp_path), ["png"])
    assert collect_sorted_tuples(images_df.select("file_name")) == [
        ("a+é b%20.png",),
        ("junk.png",),
    ]
    manifest_df = literal_table(
        spark, [[name] for name in [*files, "absent.png"]], "file_name string"
    )
    valid_df, rejected_df = validate_images(manifest_df, images_df)
    assert collect_sorted_tuples(valid_df) == [("a+é b%20.png",)]
    reasons = {"absent.png": "no_file", "c.gif": "no_file", "junk.png": "unreadable"}
    assert dict(collect_sorted_tuples(rejected_df)) == reasons


def test_folder_round_trip_handles_special_names_and_missing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "BYTES_AT_ONCE", 10)
    names = [
        "_DSC1.png",
        ".hidden",
        "a.gz",
        "x:y*[1]{2}?.png",
        "50% é\n#",
        "b._COPYING_",
        " ",
    ]
    rows = [
        (name, n, datetime(1999, 1, n + 1), b"\0" * n) for n, name in enumerate(names)
    ]
    files_df, folder = (
        literal_table(spark, rows, folders.FILE_SCHEMA),
        tmp_path / "_in %41 #box",
    )
    folders.write_files(files_df, str(folder))
    (folder / "subfolder").mkdir()
    listing_df = folders.list_files(spark, str(folder))
    assert collect_sorted_tuples(
        folders.read_files(listing_df, str(folder))
    ) == collect_sorted_tuples(files_df)
    (folder / "a.gz").unlink()
    missing_df = folders.read_files(listing_df, str(folder)).filter("content is null")
    assert collect_sorted_tuples(missing_df.select("file_name")) == [("a.gz",)]
    with pytest.raises(FileNotFoundError):
        folders.list_files(spark, str(tmp_path / "absent"))


def test_folder_source_supports_rare_formats(spark, tmp_path):
    for name, content in {
        **RARE_FORMATS,
        "_DSC1.JPG": make_grey_jpeg(),
        "void +1.png": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    loaded_df = photo_files_load(spark, "unused", pictures=str(tmp_path)).drop(
        "stem", "extension"
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("_DSC1.JPG", "ok", 8, 8, 8192, 8192, 8192),
        ("bits.png", "ok", 3, 2, 765, 765, 765),
        ("deep.png", "ok", 1, 1, 10, 20, 30),
        ("grey.jpg", "ok", 8, 8, 8192, 8192, 8192),
        ("palette.bmp", "ok", 4, 1, 31, 62, 93),
        ("void +1.png", "unreadable", *[None] * 5),
    ]


@pytest.mark.skipif(
    bool(find_spec("PIL")), reason="with Pillow a table may hold any format"
)
def test_table_source_reports_rejection_reasons(spark, tmp_path, setting):
    files = {
        **RARE_FORMATS,
        "cut.png": png(make_random_pixels(2, 2))[:-20],
        "large.png": png(make_random_pixels(9, 9)),
    }
    table_path = str(tmp_path / "files.parquet")
    literal_table(
        spark, files.items(), "file_name string, content binary"
    ).write.parquet(table_path)
    setting(PIXEL_LIMIT_SETTING, 80)
    photo_files_load(spark, "unused", str(tmp_path), pictures=table_path)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "file_name", "reason"
    )
    reasons = dict.fromkeys(RARE_FORMATS, "unsupported_format")
    assert dict(collect_sorted_tuples(rejected_df)) == reasons | {
        "cut.png": "damaged",
        "large.png": "too_large",
    }


@pytest.mark.skipif(
    bool(find_spec("PIL")), reason="with Pillow a folder may hold any format"
)
def test_folder_source_reports_rejection_reasons(spark, tmp_path, setting):
    (folder := tmp_path / "pictures").mkdir()
    (folder / "deep grey.png").write_bytes(
        make_packed_png([b"\xff\0"], width=1, depth=16, colour=0)
    )
    (folder / "large.jpg").write_bytes(make_grey_jpeg())
    (folder / "large.png").write_bytes(png(make_random_pixels(9, 9)))
    setting(PIXEL_LIMIT_SETTING, 60)
    photo_files_load(spark, "unused", str(tmp_path), pictures=str(folder))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")).select("file_name", "reason")
    ) == [
        ("deep grey.png", "unsupported_format"),
        ("large.jpg", "too_large"),
        ("large.png", "too_large"),
    ]
