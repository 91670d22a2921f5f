"""Models trained on historical sales: forecasting, refund risk and outlet segmentation."""
