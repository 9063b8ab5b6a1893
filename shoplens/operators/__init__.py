"""DataFrame -> DataFrame transforms; stateless ones serve batch and streaming."""
