"""The four reporting views and the three report pages built on them."""
