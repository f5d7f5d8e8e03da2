"""The picture and tag jobs, against plain calculations on one picture or pair at a time."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from assayer.plans.photos import curation, end_to_end, pictures, tagging, training
from assayer.sources import images
from assayer.sources.codecs import decode_images
from assayer.sources.delimited import write_delimited
from assayer.sources.tables import read_table
from assayer.streaming.photos import photo_upload_stream, watch_drop_folder
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    to_sorted_pandas,
    rank_auc,
    report,
    table,
    collect_sorted_tuples,
)
from tests.odd_tables import variant
from tests.pictures import make_grey_jpeg, make_random_pixels, png


@pytest.fixture(scope="module")
def decoded(data):
    """The readable pictures by file name, in name order."""
    files = table(data, "photo_files").sort_values("file_name")
    return {
        f.file_name: one
        for f in files.itertuples()
        for _, one in decode_images([f.content])
    }


@pytest.fixture(scope="module")
def flags(data):
    """For every photo, whether it has each tag."""
    posts = table(data, "recipes")
    return (posts.filter(regex="^tag_") == 1).groupby(posts.photo_id).any()


@pytest.fixture(scope="module")
def embeddings(data, decoded):
    inputs = pd.DataFrame(
        {name: resize_image(picture).ravel() for name, picture in decoded.items()}
    ).T
    return margins(data, "backbone", inputs).clip(lower=0)


@pytest.fixture(scope="module")
def scores(data, embeddings):
    return (1 / (1 + np.exp(-margins(data, "tags", embeddings)))).round(6)


@pytest.fixture(scope="module")
def judged(scores, flags):
    """Scores and truth of the photos that have a readable picture."""
    truth = flags[(flags.index + ".png").isin(scores.index)]
    return scores.loc[truth.index + ".png"].set_axis(truth.index), truth


def resize_image(picture):
    rows, columns = (
        [(2 * i + 1) * side // 32 for i in range(16)] for side in picture.shape[:2]
    )
    return picture[np.ix_(rows, columns)] / 255


def normalised(picture):
    height, width, _ = picture.shape
    side = min(height, width)
    square = picture[(height - side) // 2 :, (width - side) // 2 :][:side, :side]
    return (
        (resize_image(square) - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
    ).ravel()


def margins(data, model, inputs):
    units = table(data, "saved_models").query("model == @model").sort_values("unit")
    found = inputs.to_numpy() @ np.stack(units.weights).T + units.bias.to_numpy()
    return pd.DataFrame(found, inputs.index, units.unit.to_numpy())


def expected_status(name, decoded):
    if not name.endswith((".png", ".PNG", ".jpg", ".JPG", ".bmp")):
        return "bad_extension"
    return "ok" if name in decoded else "unreadable"


def compute_classification_metrics(said, truth, axis):
    support, predicted, hits = (
        part.sum(axis=axis) for part in (truth, said, said & truth)
    )
    counts = {"support": support, "predicted": predicted, "hits": hits}
    shares = {
        "accuracy": (said == truth).mean(axis=axis),
        "precision": hits / predicted,
    }
    shares |= {"recall": hits / support, "f1": 2 * hits / (support + predicted)}
    return pd.DataFrame(counts | shares).fillna(0)


def compute_r_precisions(given, truth):
    rankings = (
        sorted(zip(given.loc[p], given.columns, truth.loc[p]))[::-1]
        for p in truth.index
    )
    return [
        sum(t for *_, t in best[:r]) / max(r, 1)
        for best, r in zip(rankings, truth.sum(axis=1))
    ]


def mean_test_auc(rows):
    tags = [
        tag
        for _, tag in rows[rows.split == "test"].groupby("tag")
        if tag.label.sum() >= 5
    ]
    return np.mean([rank_auc(tag.prob, tag.label) for tag in tags])


def test_catalogue(spark, data, decoded, tmp_path):
    rows = pictures.photo_files_load(spark, data, str(tmp_path)).collect()
    assert len(rows) == len(table(data, "photo_files"))
    for row in rows:
        assert row.status == expected_status(row.file_name, decoded)
        assert row.file_name == row.stem + (
            "" if row.extension is None else f".{row.extension}"
        )
        picture = decoded[row.file_name] if row.status == "ok" else None
        expected = (
            [None] * 5
            if picture is None
            else [
                *picture.shape[1::-1],
                *picture.sum(axis=(0, 1)),
            ]
        )
        assert list(row[4:]) == expected
    assert len(pd.read_parquet(tmp_path / "catalogue")) == sum(
        row.status == "ok" for row in rows
    )
    assert len(pd.read_parquet(tmp_path / "rejected")) == sum(
        row.status != "ok" for row in rows
    )


def test_catalogue_of_a_folder(spark, data, tmp_path):
    for name, content in {
        "a.png": png(make_random_pixels(2, 3)),
        "b.txt": b"text",
        "c.png": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    rows = pictures.photo_files_load(spark, data, pictures=str(tmp_path))
    assert collect_sorted_tuples(rows.select("stem", "status", "width")) == [
        ("a", "ok", 3),
        ("b", "bad_extension", None),
        ("c", "unreadable", None),
    ]


def test_a_table_decodes_like_its_files_do_in_the_jvm(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(images, "OTHER_FORMATS", "(?s).")
    plain = str(data_root / "sf0.01")
    for file in table(plain, "photo_files").itertuples():
        (tmp_path / file.file_name).write_bytes(file.content)
    from_table = pictures.photo_files_load(spark, plain).where(
        "file_name not rlike '^[._]'"
    )
    assert_same_rows(
        pictures.photo_files_load(spark, plain, pictures=str(tmp_path)), from_table
    )


def test_prepared_pictures_and_embeddings(spark, data, decoded, embeddings):
    prepared = to_sorted_pandas(pictures.photo_prepare(spark, data), "file_name")
    np.testing.assert_allclose(
        np.stack(prepared.pixels), [*map(normalised, decoded.values())], atol=1e-6
    )
    embedded = (
        to_sorted_pandas(pictures.photo_embed(spark, data), "file_name")
        .set_index("file_name")
        .embedding
    )
    np.testing.assert_allclose(np.stack(embedded), embeddings, atol=1e-10)
    np.testing.assert_array_equal(embedded["all.png"], embedded["stray.png"])


def test_augmented_pixels_come_from_where_the_parameters_say(spark, data, decoded):
    rows = to_sorted_pandas(pictures.photo_augment(spark, data), "file_name", "copy_no")
    assert list(zip(rows.file_name, rows.copy_no)) == list(
        itertools.product(decoded, (1, 2))
    )
    assert 19 < rows.angle.abs().max() <= 20 and 0.19 < rows.shift_y.abs().max() <= 0.2
    assert rows.flipped.mean() == pytest.approx(0.5, abs=0.06)
    for row in rows[::40].itertuples():
        source = resize_image(decoded[row.file_name])
        copy = row.pixels.reshape(16, 16, 3)
        for y, x in itertools.product(range(16), repeat=2):
            # With the imaginary axis pointing up, a counter-clockwise turn is a multiplication.
            place = complex((15 - x if row.flipped else x) - 7.5, 7.5 - y)
            place = (place - 16 * complex(row.shift_x, -row.shift_y)) / 1j ** (
                row.angle / 90
            )
            around = np.clip([7.5 - place.imag, 7.5 + place.real], 0, 15)
            four = source[
                np.ix_(*[[math.floor(at), math.ceil(at)] for at in around])
            ].reshape(4, 3)
            assert (four.min(axis=0) - 1e-6 <= copy[y, x]).all()
            assert (copy[y, x] <= four.max(axis=0) + 1e-6).all()
    cropped = to_sorted_pandas(
        pictures.photo_augment(spark, data, min_crop_area=0.3), "file_name", "copy_no"
    )
    assert cropped.angle.equals(rows.angle)
    assert (np.stack(cropped.pixels) != np.stack(rows.pixels)).any()


def test_uploads_get_their_dish_or_a_rejection(spark, data, decoded, tmp_path):
    rows = photo_upload_stream(spark, data, str(tmp_path)).collect()
    inputs = pd.DataFrame(
        {name: normalised(picture) for name, picture in decoded.items()}
    ).T
    dishes = margins(data, "dish", inputs).idxmax(axis=1)
    assert len(rows) == len(table(data, "photo_files"))
    for name, status, error_code, dish in rows:
        assert status == expected_status(name, decoded)
        assert error_code == (1001 if status == "bad_extension" else None)
        assert dish == (dishes[name] if status == "ok" else None)
    assert len(pd.read_parquet(tmp_path / "uploads")) == sum(
        row.error_code is None for row in rows
    )


def test_dropped_files_are_answered_once_across_restarts(spark, data, tmp_path):
    (folder := tmp_path / "dropped").mkdir()
    output = tmp_path / "out"
    drawn = {f"_DSC {n}%é.png": make_random_pixels(12 + n, 20) for n in range(6)}
    contents = {name: png(picture) for name, picture in drawn.items()}
    contents |= {
        ".grey.jpg": make_grey_jpeg(),
        "empty.png": b"",
        "notes.txt": b"no picture",
    }
    drawn[".grey.jpg"] = np.full((8, 8, 3), 128)

    def drop_and_run(names):
        for name in names:
            (folder / name).write_bytes(contents[name])
            os.utime(folder / name, (1e9 / len(name),) * 2)
        model = f"{data}/saved_models.parquet"
        return collect_sorted_tuples(
            watch_drop_folder(spark, str(folder), model, str(output))
        )

    def answer(name):
        status, dish = expected_status(name, drawn), None
        if status == "ok":
            dish = (
                margins(data, "dish", pd.DataFrame([normalised(drawn[name])]))
                .iloc[0]
                .idxmax()
            )
        return (
            name,
            len(contents[name]),
            status,
            1001 if status == "bad_extension" else None,
            dish,
        )

    names = sorted(contents)
    assert drop_and_run([]) == []
    assert drop_and_run(names[:3]) == [*map(answer, names[:3])]
    (folder / names[0]).unlink()
    assert drop_and_run(names[3:5]) == [*map(answer, names[:5])]
    # As after a crash: the last batch is written, but not marked as complete.
    (output / "answers" / "batch=1" / "_COMPLETE").unlink()
    for mark in (output / "progress" / "commits").glob("*2*"):
        mark.unlink()
    assert drop_and_run(names[5:]) == [*map(answer, names)]
    kept = pd.read_parquet(output / "uploads")
    assert sorted(zip(kept.file_name, kept.content)) == sorted(contents.items())[:-1]


def test_a_stored_network_of_full_size_accounts_for_every_file(spark, tmp_path):
    draw, size = np.random.default_rng(0), 224
    first = draw.normal(size=(8, 3 * size**2)) / 200
    second = draw.normal(size=(2, 8))
    units = [("backbone", f"e{n}", 0.5, weights) for n, weights in enumerate(first)]
    units += [("tags", "tag_b", 1.0, second[1]), ("tags", "tag_a", 1.0, second[0])]
    location = str(tmp_path / "units.parquet")
    pd.DataFrame(units, columns=["model", "unit", "bias", "weights"]).to_parquet(
        location
    )
    with pytest.raises(ValueError, match="takes 150528 inputs but gets 768"):
        tagging.import_tagger(spark, location, size=16)
    layers = tagging.import_tagger(spark, location, str(tmp_path))
    assert collect_sorted_tuples(layers) == [(1, 8, 150528), (2, 2, 8)]

    (folder := tmp_path / "pictures").mkdir()
    drawn = {
        "_small.png": make_random_pixels(13, 30),
        ".large.png": make_random_pixels(240, 331),
    }
    for name, content in {
        "empty.png": b"",
        "other.PNG": png(make_random_pixels(2, 2)),
    }.items():
        (folder / name).write_bytes(content)
    for name, picture in drawn.items():
        (folder / name).write_bytes(png(picture))
    scored = tagging.score_picture_files(
        spark, str(tmp_path / "model"), str(folder), str(tmp_path)
    )
    found = {row.file_name: row[1:] for row in scored.collect()}
    assert found.pop("empty.png") == ("unreadable", None)
    assert found.pop("other.PNG") == ("skipped", None)
    best = (
        pd.read_parquet(tmp_path / "rankings")
        .query("position == 1")
        .set_index("file_name")
        .tag
    )
    for name, picture in drawn.items():
        places = (
            (2 * np.arange(size) + 1) * side // (2 * size) for side in picture.shape[:2]
        )
        hidden = np.maximum(first @ (picture[np.ix_(*places)].ravel() / 255) + 0.5, 0)
        expected = 1 / (1 + np.exp(-(second @ hidden + 1)))
        assert found[name] == ("ok", pytest.approx(expected.tolist(), abs=1e-9))
        assert best[name] == ("tag_a", "tag_b")[expected.argmax()]


def test_the_manifest_of_a_folder_equals_that_of_its_table(spark, data_root, tmp_path):
    data = str(data_root / "sf0.01")
    for file in table(data, "photo_files").itertuples():
        (tmp_path / file.file_name).write_bytes(file.content)
    of_folder = curation.photo_training_manifest(
        spark, data, pictures=str(tmp_path)
    ).toArrow()
    assert {"kept", "no_file", "unreadable"} <= set(of_folder["status"].to_pylist())
    assert_same_rows(of_folder, curation.photo_training_manifest(spark, data))


def test_folder_scoring_ranks_every_tag(spark, data, scores, tmp_path):
    rows = to_sorted_pandas(
        tagging.photo_folder_scoring(spark, data, str(tmp_path)),
        "file_name",
        "position",
    )
    expected = scores[scores.index.str.endswith("png")]
    np.testing.assert_allclose(
        rows.pivot(index="file_name", columns="tag", values="score"), expected
    )
    assert rows.sort_values(
        ["file_name", "score", "tag"], ascending=[True, False, False]
    ).equals(rows)
    assert len(read_csv_rows(tmp_path / "skipped")) == len(
        table(data, "photo_files")
    ) - len(expected)


def test_a_tagger_whose_sizes_do_not_fit_is_refused(spark, data, tmp_path):
    def without_a_unit(models):
        return models.filter([unit != "e00" for unit in models["unit"].to_pylist()])

    broken = variant(data, tmp_path / "data", saved_models=without_a_unit)
    with pytest.raises(ValueError, match="takes 32 inputs but gets 31"):
        tagging.photo_folder_scoring(
            spark, data, models=f"{broken}/saved_models.parquet"
        )


def test_metrics_per_tag_and_their_summary(spark, data, judged):
    given, truth = judged
    said = given >= 0.5
    expected = compute_classification_metrics(said, truth, axis=0).assign(
        auc=[rank_auc(given[t], truth[t]) for t in truth]
    )
    np.testing.assert_allclose(
        to_sorted_pandas(tagging.photo_tag_metrics(spark, data), "tag").set_index(
            "tag"
        ),
        expected,
    )
    support, predicted, hits = expected[["support", "predicted", "hits"]].sum()
    pooled = [hits / predicted, hits / support, 2 * hits / (support + predicted)]
    means = [
        expected.f1.mean(),
        expected.auc.mean(),
        np.mean(compute_r_precisions(given, truth)),
    ]
    summary = tagging.photo_multilabel_summary(spark, data).first()
    assert list(summary) == pytest.approx(
        [len(truth), (said == truth).all(axis=1).mean(), *pooled, *means]
    )


def test_metrics_per_photo(spark, data, judged, tmp_path):
    given, truth = judged
    expected = compute_classification_metrics(given >= 0.5, truth, axis=1).assign(
        f1=compute_r_precisions(given, truth)
    )
    rows = to_sorted_pandas(
        tagging.photo_item_metrics(spark, data, str(tmp_path)), "photo_id"
    )
    np.testing.assert_allclose(rows.set_index("photo_id"), expected)
    assert len(read_csv_rows(tmp_path / "photo_metrics")) == len(rows)
    assert read_csv_rows(tmp_path / "pooled_metrics").recall[0] == pytest.approx(
        rows.hits.sum() / truth.sum().sum()
    )


def test_losses(spark, data, judged):
    p = judged[0].clip(1e-7, 1 - 1e-7).to_numpy()
    truth = judged[1].to_numpy()
    plain = -np.log(np.where(truth, p, 1 - p))
    rows = to_sorted_pandas(tagging.photo_tag_losses(spark, data), "tag")
    assert rows.pairs.tolist() == [truth.size] + [len(truth)] * 97
    for name, loss in (
        ("log_loss", plain),
        ("asymmetric_loss", plain * np.where(truth, 0.93 * p + 0.07, 0.07 * p)),
    ):
        np.testing.assert_allclose(rows[name], [loss.mean(), *loss.mean(axis=0)])


@pytest.mark.parametrize("threshold", [0.3, 0.12])
def test_auto_merge_equals_merging_one_pair_at_a_time(spark, data, flags, threshold):
    tags = [(name, [name], set(flags.index[flags[name]])) for name in flags]

    def overlap(pair):
        return len(pair[0][2] & pair[1][2]) / max(len(pair[0][2] | pair[1][2]), 1)

    while (
        len(tags) > 1
        and overlap(best := max(itertools.combinations(tags, 2), key=overlap))
        >= threshold
    ):
        a, b = best
        tags = [tag for tag in tags if tag not in best] + [
            (f"{a[0]}_{b[0]}", a[1] + b[1], a[2] | b[2])
        ]
    expected = sorted(
        (name, sorted(members), len(photos)) for name, members, photos in tags
    )
    assert (
        collect_sorted_tuples(curation.tag_auto_merge(spark, data, threshold=threshold))
        == expected
    )


def test_ingest_finds_tags_by_prefix_and_tells_null_from_empty(spark, tmp_path):
    # Made-up posts: two visits to one photo, and a post without a photo id.
    header = "photo_id;account;posted_at;caption;hashtags;likes;comments;tag_b;tag_a"
    posts = [
        'p;x;2021-03-01 10:00:00;"";#a;1;2;1;0',
        "p;x;2021-03-01 11:00:00;;#a;1;2;0;1",
        ';;;"a;\n";;;;1;1',
    ]
    (tmp_path / "in.csv").write_text("\n".join([header, *posts]))
    photos = curation.ingest_recipes(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert collect_sorted_tuples(photos) == [("p", 2, 1, ["tag_a", "tag_b"])]
    assert pd.read_parquet(tmp_path / "quarantine").caption.tolist() == ["a;\n"]


def test_tag_jobs_deliver_their_tables(spark, data, flags, tmp_path):
    shares = to_sorted_pandas(curation.tag_shares(spark, data, str(tmp_path)))
    photos = pd.read_parquet(tmp_path / "photos")
    assert len(photos) == len(flags)
    assert set(photos.tags.explode().dropna()) == set(shares.tag[shares.kept])
    merged = to_sorted_pandas(curation.tag_group_merge(spark, data, str(tmp_path)))
    written = [len(pd.read_parquet(tmp_path / name)) for name in ("tagged", "untagged")]
    assert written == [(~merged.untagged).sum(), merged.untagged.sum()]


def test_all_tags_training(spark, data, judged, tmp_path):
    rows = to_sorted_pandas(
        training.photo_all_tags_training(spark, data, str(tmp_path))
    )
    np.testing.assert_array_equal(
        rows.pivot(index="photo_id", columns="tag", values="label"), judged[1]
    )
    assert rows.prob.between(0, 1).all() and mean_test_auc(rows) > 0.7
    test = rows[rows.split == "test"]
    assert (
        len(read_csv_rows(tmp_path / "photo_metrics"))
        == test.photo_id.nunique()
        == round(0.3 * len(judged[1]))
    )
    right = ((test.prob >= 0.5) == test.label).mean()
    assert read_csv_rows(tmp_path / "pooled_metrics").accuracy[0] == pytest.approx(
        right
    )

    ranked = to_sorted_pandas(
        tagging.photo_folder_scoring(spark, data, models=str(tmp_path / "model"))
    )
    both = rows.assign(file_name=rows.photo_id + ".png").merge(ranked)
    assert len(both) == len(rows)
    np.testing.assert_allclose(both.score, both.prob, atol=1e-6)


def test_dish_training_keeps_its_best_pass(spark, data, tmp_path):
    rows = to_sorted_pandas(training.photo_dish_training(spark, data, str(tmp_path)))
    held = rows[rows.split == "validation"]
    assert np.mean([row.predicted in row.dishes for row in held.itertuples()]) > 0.75
    passes = report(tmp_path, "passes")
    checked = {
        p["pass"]: p["r_precision"]
        for p in passes["curve"]
        if p["split"] == "validation"
    }
    assert checked[passes["best_pass"]] == max(checked.values())
    assert set(pd.read_parquet(tmp_path / "without_dish").photo_id).isdisjoint(
        rows.photo_id
    )


def test_a_recipe_file_leads_to_rankings_by_a_deep_tagger(
    spark, data, scores, judged, tmp_path
):
    write_delimited(read_table(spark, data, "recipes"), str(tmp_path / "csv"), ";")
    out = tmp_path / "out"
    rows = to_sorted_pandas(
        end_to_end.train_from_recipe_file(spark, str(tmp_path / "csv"), data, str(out))
    )
    assert len(rows) == 97 * scores.index.str.endswith("png").sum()
    assert tagging.Tagger.load(spark, str(out / "model")).head.weights.shape == (
        97,
        512,
    )
    truth = judged[1].rename(index="{}.png".format).stack()
    photos = rows.dropna().rename(columns={"score": "prob"})
    assert len(photos) == len(truth)
    labels = truth[list(zip(photos.file_name, photos.tag))].to_numpy()
    assert mean_test_auc(photos.assign(label=labels)) > 0.7


def test_uploads_are_answered_by_the_dish_model_just_trained(
    spark, data, decoded, tmp_path
):
    rows = to_sorted_pandas(
        end_to_end.photo_dish_train_and_serve(spark, data, str(tmp_path))
    )
    assert rows.status.tolist() == [
        expected_status(name, decoded) for name in rows.file_name
    ]
    assert rows.probs.notna().equals(rows.status == "ok")
    np.testing.assert_allclose(np.stack(rows.probs.dropna()).sum(axis=1), 1)
    held = rows[rows.split == "validation"]
    right = (held.dish == held.label).mean()
    assert report(tmp_path / "training", "validation") == {
        "accuracy": pytest.approx(right)
    }
    assert right > 0.75
