"""Image preparation for a classifier: each listed image is centred on a transparent square
of side ``max(min_side, width, height)`` and resized to a fixed side.

Images come from Spark's ``image`` source (decoded pixels, BGR channel order). Pixel work is
per-image array arithmetic, done with NumPy on Arrow batches inside ``mapInPandas``; Spark
partitions the images and joins them to the label manifest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUT_SCHEMA = "file_name string, category bigint, side int, width int, height int, mode string, data binary"


def _to_rgba(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    a = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)
    if c == 1:
        rgb = np.repeat(a, 3, axis=2)
        alpha = np.full((h, w, 1), 255, np.uint8)
    elif c == 3:
        rgb = a[:, :, ::-1]
        alpha = np.full((h, w, 1), 255, np.uint8)
    else:
        rgb = a[:, :, 2::-1]
        alpha = a[:, :, 3:4]
    return np.concatenate([rgb, alpha], axis=2)


def pad_square(rgba: np.ndarray, min_side: int) -> np.ndarray:
    """Centre the image on a transparent square of side max(min_side, width, height)."""
    h, w = rgba.shape[:2]
    side = max(min_side, w, h)
    out = np.zeros((side, side, 4), np.uint8)
    top, left = (side - h) // 2, (side - w) // 2
    out[top:top + h, left:left + w] = rgba
    return out


def resize(img: np.ndarray, size: int) -> np.ndarray:
    """Box-filter resize of a square image: each output pixel averages its source area, or repeats
    the nearest pixel where the image grows."""
    side = img.shape[0]
    edges = np.linspace(0, side, size + 1)
    idx = np.floor(edges).astype(int)
    rows = np.add.reduceat(img.astype(np.float64), idx[:-1], axis=0)
    width = np.maximum(np.diff(idx), 1)  # reduceat takes the one pixel of an empty area
    rows /= width[:, None, None]
    cols = np.add.reduceat(rows, idx[:-1], axis=1)
    cols /= width[None, :, None]
    return np.clip(np.rint(cols), 0, 255).astype(np.uint8)


def square_resize(images: DataFrame, manifest: DataFrame, size: int = 64, min_side: int = 256) -> DataFrame:
    """Padded and resized RGBA pixels of every image listed in the manifest."""
    labels = manifest.dropDuplicates(["file_name"])
    joined = images.select(F.element_at(F.split("image.origin", "/"), -1).alias("file_name"),
                           "image.height", "image.width", "image.nChannels", "image.data").join(labels, "file_name")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                sq = pad_square(_to_rgba(r.data, r.height, r.width, r.nChannels), min_side)
                out.append((r.file_name, r.category, sq.shape[0], size, size, "RGBA", resize(sq, size).tobytes()))
            yield pd.DataFrame(out, columns=["file_name", "category", "side", "width", "height", "mode", "data"])

    return joined.mapInPandas(run, OUT_SCHEMA)
