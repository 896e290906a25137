-- Typed hardware versions.
SELECT CAST(hwver AS INTEGER) AS hwver, devtype, manufacturer, model FROM hardware_models
