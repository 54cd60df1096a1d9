"""A hand-encoded ONNX model, so the tests do not need an ONNX authoring library."""


def channel_mean_model(batch_size=None):
    """Return a serialized ONNX model of GlobalAveragePool followed by Flatten. Field numbers follow onnx.proto."""

    def encode_field(number, *parts):
        payload = b"".join(parts)
        return bytes([number << 3 | 2, len(payload)]) + payload

    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    pool = encode_field(
        1,
        encode_field(1, b"x"),
        encode_field(2, b"p"),
        encode_field(4, b"GlobalAveragePool"),
    )
    flatten = encode_field(
        1, encode_field(1, b"p"), encode_field(2, b"y"), encode_field(4, b"Flatten")
    )
    shape = (
        encode_field(2, encode_field(1, bytes([8, batch_size])), *[encode_field(1)] * 3)
        if batch_size
        else b""
    )
    graph_io = encode_field(
        11, encode_field(1, b"x"), encode_field(2, encode_field(1, b"\x08\x01", shape))
    ), encode_field(12, encode_field(1, b"y"), float_type)
    graph = encode_field(7, pool, flatten, encode_field(2, b"g"), *graph_io)
    return b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")
