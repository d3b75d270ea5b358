from lakelab.plans.colours import colour_label_palette


def test_mean_colour_beside_palette_colour(spark):
    rows = [("orange", 250, 100, None), ("orange", 240, 110, 10), ("Red", 255, 0, 0), (None, 1, 2, 3), ("grey", None, None, None)]
    got = {r[0]: tuple(r[1:]) for r in colour_label_palette(
        spark.createDataFrame(rows, "Label string, R int, G int, B int")).collect()}
    assert got == {"orange": (2, 245.0, 105.0, 10.0, 255, 112, 0), "Red": (1, 255.0, 0.0, 0.0, None, None, None),
                   "grey": (1, None, None, None, 150, 150, 150)}
