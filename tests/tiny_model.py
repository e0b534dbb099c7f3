"""A stub model with the file layout of a pretrained model that looks up token vectors in a given embedding table.

The few ONNX messages required are encoded directly in the Protocol Buffers wire format.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")

_FLOAT, _INT64 = 1, 7


def write_tiny_model(
    model_dir: Path, words: Sequence[str], embeddings: np.ndarray, summed: bool = False
) -> str:
    """Write a tokenizer and an ONNX model to ``model_dir`` and return its path.

    ``embeddings`` has one row per special token and word. If ``summed`` is true, the model outputs the sum of the
    token embeddings.
    """
    model_dir.mkdir()
    vocabulary = {
        token: token_id for token_id, token in enumerate([*SPECIAL_TOKENS, *words])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    # Mimic pretrained tokenizers, which ship with truncation enabled.
    tokenizer.enable_truncation(8)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    nodes = [
        _encode_message((1, "table"), (1, "input_ids"), (2, "vectors"), (4, "Gather"))
    ]
    initializers = [_encode_tensor("table", _FLOAT, embeddings.astype("<f4"))]
    if summed:
        nodes.append(
            _encode_message(
                (1, "vectors"), (1, "axes"), (2, "logits"), (4, "ReduceSum")
            )
        )
        initializers.append(_encode_tensor("axes", _INT64, np.array([1], "<i8")))
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "tiny"),
        *((5, initializer) for initializer in initializers),
        (11, _value("input_ids", _INT64)),
        (12, _value("logits" if summed else "vectors", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _value(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
