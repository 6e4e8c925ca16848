"""Image kernels over the stored photo layout (8-bit pixels row by row,
channels in BGR order), as NumPy helpers and Arrow-batched UDFs.

Images are kept one per row; each UDF call receives a batch of rows and
works on each small image with vectorised NumPy, so no image ever leaves its
task and no pixel becomes a row of its own.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

#: Luminance weights of red, green and blue (ITU-R BT.709 as used by common
#: image libraries for RGB to grey conversion).
GRAY_WEIGHTS = (0.2125, 0.7154, 0.0721)


def decode(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Bytes to a ``height x width x channels`` uint8 array."""
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), int(channels))


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Float RGB in [0, 1] from a BGR (or BGRA, or single channel) array."""
    x = img.astype(np.float64) / 255.0
    if x.shape[2] == 1:
        return np.repeat(x, 3, axis=2)
    return x[:, :, 2::-1][:, :, :3]


def gray(rgb: np.ndarray) -> np.ndarray:
    r, g, b = GRAY_WEIGHTS
    return r * rgb[:, :, 0] + g * rgb[:, :, 1] + b * rgb[:, :, 2]


def pad_square(img: np.ndarray, fill: int = 0) -> np.ndarray:
    """Pads the right or bottom edge so the image is square."""
    h, w = img.shape[:2]
    side = max(h, w)
    out = np.full((side, side) + img.shape[2:], fill, dtype=img.dtype)
    out[:h, :w] = img
    return out


def resize_bilinear(img: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Bilinear resize of every channel to ``size`` (pixel centres aligned)."""
    h, w = img.shape[:2]
    oh, ow = size
    ys = np.clip((np.arange(oh) + 0.5) * h / oh - 0.5, 0, h - 1)
    xs = np.clip((np.arange(ow) + 0.5) * w / ow - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    if img.ndim == 3:
        fy, fx = fy[..., None], fx[..., None]
    a = img[y0][:, x0]
    b = img[y0][:, x1]
    c = img[y1][:, x0]
    d = img[y1][:, x1]
    return (a * (1 - fy) * (1 - fx) + b * (1 - fy) * fx + c * fy * (1 - fx) + d * fy * fx)


def glcm_stats(levels: np.ndarray, distance: int = 5) -> tuple[float, float] | None:
    """Dissimilarity and correlation of the symmetric, normalised grey-level
    co-occurrence of pixel pairs ``distance`` columns apart."""
    if levels.shape[1] <= distance:
        return None
    a = levels[:, :-distance].astype(np.float64).ravel()
    b = levels[:, distance:].astype(np.float64).ravel()
    dissimilarity = float(np.mean(np.abs(a - b)))
    x = np.concatenate([a, b])
    y = np.concatenate([b, a])
    mu = x.mean()
    var = np.mean((x - mu) ** 2)
    if var <= 1e-30:
        return dissimilarity, 1.0
    return dissimilarity, float(np.mean((x - mu) * (y - mu)) / var)


def gabor_filter(frequency: float, angle: float, sigma: float) -> np.ndarray:
    """A cosine wave running in direction ``angle`` under a round Gaussian of
    width ``sigma``, cut off three widths out along the nearer axis."""
    reach = math.ceil(3 * sigma * max(abs(math.cos(angle)), abs(math.sin(angle))))
    down, right = np.mgrid[-reach:reach + 1, -reach:reach + 1]
    wave = np.cos(2 * np.pi * frequency * (right * math.cos(angle) + down * math.sin(angle)))
    return wave * np.exp(-(down ** 2 + right ** 2) / (2 * sigma ** 2)) / (2 * np.pi * sigma ** 2)


def mean_response_weights(kernel: np.ndarray, size: int) -> np.ndarray:
    """Weight of each pixel of a ``size`` x ``size`` image in the mean of its
    convolution with a square ``kernel``, with mirrored borders.

    The mean is linear in the image, so a dot product with these weights
    replaces the convolution.
    """
    taps = len(kernel)
    source = np.pad(np.arange(size), taps // 2, mode="symmetric")
    # how often a tap of the kernel meets a pixel row (or column)
    meets = np.stack([np.bincount(source[t:t + size], minlength=size) for t in range(taps)], axis=1)
    return meets @ kernel[::-1, ::-1] @ meets.T / size ** 2


@lru_cache(maxsize=16)
def _gabor_weights(frequency: float, angle: float, sigma: float, size: int) -> np.ndarray:
    return mean_response_weights(gabor_filter(frequency, angle, sigma), size)


GABOR_THETAS = (0.0, math.pi * 0.25, math.pi * 0.5, math.pi)


def texture_vector(img: np.ndarray, size: int = 200, frequency: float = 1.0,
                   sigma: float = 10.0, thetas=GABOR_THETAS) -> list[float]:
    """Six texture features: mean real Gabor responses at four angles and the
    co-occurrence dissimilarity and correlation, after padding to a square
    and resizing to ``size`` x ``size``."""
    rgb = resize_bilinear(pad_square(to_rgb(img)), (size, size))
    g = np.clip(gray(rgb), 0.0, 1.0)
    feats = [float(np.vdot(_gabor_weights(frequency, t, sigma, size), g)) for t in thetas]
    stats = glcm_stats((g * 255).astype(np.uint8))
    return feats + list(stats)


# --------------------------------------------------------------------------
# UDFs over the photo struct (origin, height, width, nChannels, mode, data)
# --------------------------------------------------------------------------

def _images(photo: pd.DataFrame):
    for h, w, c, d in zip(photo["height"], photo["width"], photo["nChannels"], photo["data"]):
        if d is None or pd.isna(h):
            yield None
        else:
            yield decode(d, h, w, c)


@pandas_udf(ArrayType(DoubleType()))
def grayscale_udf(photo: pd.DataFrame) -> pd.Series:
    """Grey levels in [0, 1], row by row."""
    return pd.Series([None if im is None else gray(to_rgb(im)).ravel()
                      for im in _images(photo)])


@pandas_udf(BinaryType())
def pad_square_udf(photo: pd.DataFrame) -> pd.Series:
    """Pixel bytes padded with zeros on the right or bottom to a square."""
    return pd.Series([None if im is None else pad_square(im).tobytes()
                      for im in _images(photo)])


@pandas_udf(ArrayType(DoubleType()))
def glcm_udf(photo: pd.DataFrame) -> pd.Series:
    """[dissimilarity, correlation] of grey levels five columns apart."""
    out = []
    for im in _images(photo):
        if im is None:
            out.append(None)
            continue
        stats = glcm_stats((gray(to_rgb(im)) * 255).astype(np.uint8))
        out.append(None if stats is None else list(stats))
    return pd.Series(out)


@pandas_udf(ArrayType(DoubleType()))
def texture_udf(photo: pd.DataFrame) -> pd.Series:
    """The six texture features of each photo."""
    return pd.Series([None if im is None else texture_vector(im) for im in _images(photo)])


@pandas_udf(ArrayType(DoubleType()))
def channel_means_udf(photo: pd.DataFrame) -> pd.Series:
    """Mean of the red, green and blue bytes divided by 255."""
    out = []
    for im in _images(photo):
        if im is None:
            out.append(None)
        else:
            rgb = to_rgb(im)
            out.append([float(rgb[:, :, k].mean()) for k in range(3)])
    return pd.Series(out)


def resize_image_udf(size: tuple[int, int] = (200, 200)):
    """A UDF returning each photo's pixels resized bilinearly to ``size`` as
    bytes in the stored layout (after padding to a square first, as the
    texture features do)."""
    oh, ow = size

    @pandas_udf(BinaryType())
    def resize(photo: pd.DataFrame) -> pd.Series:
        out = []
        for im in _images(photo):
            if im is None:
                out.append(None)
            else:
                r = resize_bilinear(pad_square(im).astype(np.float64), (oh, ow))
                out.append(np.clip(np.rint(r), 0, 255).astype(np.uint8).tobytes())
        return pd.Series(out)
    return resize


@pandas_udf(ArrayType(DoubleType()))
def to_tensor_udf(photo: pd.DataFrame) -> pd.Series:
    """Pixels scaled to [0, 1] with channels first in RGB order (channel,
    row, column), flattened."""
    return pd.Series([None if im is None else to_rgb(im).transpose(2, 0, 1).ravel()
                      for im in _images(photo)])
