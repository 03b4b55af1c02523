"""DataFrame operators by business area: sales, catalog, orders, integrity, checkout, changes, lifecycle, search."""
