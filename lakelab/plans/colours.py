"""Colour-name jobs: LAB features, a seeded split, classifier comparison and a colour map.

Samples are crowd-labelled sRGB colours (0-255 channels) with a colour word.
Labels are used as stored: case and surrounding spaces make a different label.
"""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.functions.colour import PALETTE_RGB, lab_to_rgb, rgb_to_lab
from lakelab.operators import ml
from lakelab.session import checkpoint_root
from lakelab.sources.tables import read_table

GRID_SIZE = 300
GRID_LIGHTNESS = 67.0
GRID_RANGE = (-100.0, 100.0)
KNN_NEIGHBOURS = 5
RGB = ["R", "G", "B"]
# Spark resolves column names case-insensitively, so LAB's "b" would clash
# with the blue channel "B"; the LAB columns carry a prefix until output.
LAB = ["lab_l", "lab_a", "lab_b"]


def _samples(spark, base_dir):
    return read_table(spark, base_dir, "colour_samples")


def labelled(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("R").isNotNull() & F.col("G").isNotNull() & F.col("B").isNotNull()
                         & F.col("Label").isNotNull())


def with_lab(samples: DataFrame, scale: float = 255.0) -> DataFrame:
    l, a, b = rgb_to_lab("R", "G", "B", scale=scale)
    return samples.withColumns({"lab_l": l, "lab_a": a, "lab_b": b})


def colour_lab_features(samples: DataFrame) -> DataFrame:
    """CIELAB (L, a, b) of every sample with all three channels."""
    s = samples.where(F.col("R").isNotNull() & F.col("G").isNotNull() & F.col("B").isNotNull())
    return with_lab(s).select("sample_id", F.col("lab_l").alias("L"), F.col("lab_a").alias("a"),
                              F.col("lab_b").alias("b"), "Label")


def _lab_sql() -> str:
    lin = "CASE WHEN {c} / 255.0 > 0.04045 THEN pow(({c} / 255.0 + 0.055) / 1.055, 2.4) ELSE {c} / 255.0 / 12.92 END"
    r, g, b = (lin.format(c=c) for c in RGB)
    x = f"(0.412453 * ({r}) + 0.357580 * ({g}) + 0.180423 * ({b})) / 0.95047"
    y = f"(0.212671 * ({r}) + 0.715160 * ({g}) + 0.072169 * ({b})) / 1.0"
    z = f"(0.019334 * ({r}) + 0.119193 * ({g}) + 0.950227 * ({b})) / 1.08883"
    f = "CASE WHEN {t} > 0.008856 THEN cbrt({t}) ELSE 7.787 * ({t}) + 16.0 / 116.0 END"
    fx, fy, fz = (f.format(t=t) for t in (x, y, z))
    return (f"SELECT sample_id, (116 * ({fy}) - 16)::DOUBLE AS L, (500 * (({fx}) - ({fy})))::DOUBLE AS a, "
            f"(200 * (({fy}) - ({fz})))::DOUBLE AS b, Label FROM colour_samples "
            f"WHERE R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL")


COLOUR_LAB_FEATURES_SQL = _lab_sql()


def colour_lab_features_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_lab_features(_samples(spark, base_dir))


def colour_label_palette(samples: DataFrame) -> DataFrame:
    """Average colour of the samples of each label, beside the palette colour of that name.

    Labels are compared as stored; one that the palette lacks keeps its row with NULL palette columns.
    """
    means = samples.where(F.col("Label").isNotNull()).groupBy("Label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c.lower()}") for c in RGB])
    palette = F.create_map(*[F.lit(v) for name, rgb in dict(PALETTE_RGB).items()
                             for v in (name, ",".join(str(int(c)) for c in rgb))])
    parts = F.split(F.try_element_at(palette, F.col("Label")), ",")
    return means.select("*", *[parts[i].cast("int").alias(f"palette_{c.lower()}") for i, c in enumerate(RGB)])


def colour_label_palette_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_label_palette(_samples(spark, base_dir))


def colour_train_valid_split(samples: DataFrame) -> DataFrame:
    """Seeded 75/25 split of the labelled samples, by a hash of the sample id."""
    return ml.seeded_split(labelled(samples), "sample_id").select("sample_id", "split")


def colour_train_valid_split_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_train_valid_split(_samples(spark, base_dir))


def _prepared(samples: DataFrame) -> DataFrame:
    s = ml.seeded_split(labelled(samples), "sample_id")
    s = s.withColumns({c: F.col(c) / F.lit(255.0) for c in RGB})
    return with_lab(s, scale=1.0)


def colour_model_comparison(samples: DataFrame) -> DataFrame:
    """Validation accuracy of naive Bayes, 5-nearest-neighbour and a random forest on RGB and LAB."""
    data = _prepared(samples)
    train = data.where(F.col("split") == "train")
    valid = data.where(F.col("split") == "valid")
    checkpoint_root(samples.sparkSession)
    train, valid = train.checkpoint(), valid.checkpoint()  # six models read them
    results = []
    for fname, cols in (("rgb", RGB), ("lab", LAB)):
        for mname, model in (("bayes", "bayes"), ("forest", "forest3")):
            pred = ml.fit_classifier(train, cols, "Label", model).predict(valid)
            results.append(ml.accuracy(pred, "Label").select(
                F.lit(mname).alias("model"), F.lit(fname).alias("features"), "n_valid", "accuracy"))
        knn = ml.knn_predict_grid(train, valid, cols, "Label", KNN_NEIGHBOURS, "sample_id", "sample_id")
        pred = valid.select("sample_id", "Label").join(knn, "sample_id", "left")
        results.append(ml.accuracy(pred, "Label").select(
            F.lit("knn").alias("model"), F.lit(fname).alias("features"), "n_valid", "accuracy"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def colour_model_comparison_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_model_comparison(_samples(spark, base_dir))


def lab_grid(spark: SparkSession, size: int = GRID_SIZE, lightness: float = GRID_LIGHTNESS) -> DataFrame:
    """A size x size grid of LAB colours at one lightness, with their clipped sRGB channels (0-1)."""
    lo, hi = GRID_RANGE
    step = (hi - lo) / (size - 1)
    g = spark.range(size * size).select((F.col("id") % size).cast("int").alias("a_index"),
                                        (F.col("id") / size).cast("int").alias("b_index"))
    g = g.withColumns({"lab_a": F.lit(lo) + F.col("a_index") * F.lit(step),
                       "lab_b": F.lit(lo) + F.col("b_index") * F.lit(step)})
    r, gg, b = lab_to_rgb(F.lit(lightness), F.col("lab_a"), F.col("lab_b"))
    return g.withColumns({"R": r, "G": gg, "B": b})


def colour_grid_map(samples: DataFrame) -> DataFrame:
    """Labels predicted by the RGB naive Bayes model over the 300 x 300 LAB grid at L = 67."""
    data = _prepared(samples)
    model = ml.fit_classifier(data.where(F.col("split") == "train"), RGB, "Label", "bayes")
    grid = lab_grid(samples.sparkSession)
    return model.predict(grid).select("a_index", "b_index", F.col("lab_a").alias("a"), F.col("lab_b").alias("b"),
                                      "R", "G", "B", "predicted")


def colour_grid_map_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_grid_map(_samples(spark, base_dir))


def _png(width: int, height: int, pixels: bytes) -> bytes:
    def chunk(tag, data):
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)
    raw = b"".join(b"\x00" + pixels[y * width * 3:(y + 1) * width * 3] for y in range(height))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw, 9)) + chunk(b"IEND", b""))


def render_grid_png(grid: DataFrame, path: str, size: int = GRID_SIZE) -> None:
    """Draw the predicted grid as a PNG, each cell in its label's palette colour (grey if unknown).

    The grid has a fixed size (size^2 small rows), so it is collected once.
    """
    cells = {(r.a_index, r.b_index): r.predicted for r in grid.select("a_index", "b_index", "predicted").collect()}
    buf = bytearray()
    for b_idx in range(size - 1, -1, -1):
        for a_idx in range(size):
            buf += bytes(PALETTE_RGB.get(str(cells.get((a_idx, b_idx), "")).strip().lower(), (128, 128, 128)))
    with open(path, "wb") as fh:
        fh.write(_png(size, size, bytes(buf)))


def colour_model_comparison_job(spark: SparkSession, base_dir: str, image_path: str) -> DataFrame:
    """Report each model's validation accuracy and render the RGB Bayes colour map."""
    samples = _samples(spark, base_dir)
    result = colour_model_comparison(samples)
    for r in result.collect():
        print(f"{r['model']:>6} {r['features']}: {r['accuracy']:.3f} on {r['n_valid']} rows")
    render_grid_png(colour_grid_map(samples), image_path)
    return result
