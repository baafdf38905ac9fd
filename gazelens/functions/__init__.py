"""Column-level codecs: lenient JSON decoding, JSON encoding and framed Avro."""
