"""Loading delivered CSV trees, survey extracts and JSON documents."""

import csv
import datetime as dt
import io
import os
import tempfile


def _write(root, rel, text, crlf=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text.replace("\n", "\r\n") if crlf else text)


def _tree():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented farm data for the test.
    _write(root, "materials.csv", "material,class,description\nDiesel,fuel,\nSeed,seed,\"bag, 50 lb\"\n")
    _write(root, "aa/farms.csv", "farm,location,commodity,size,units\nf1,06113,TOMATOES,140,[acr_us]\n")
    _write(root, "aa/materials.csv", "material,unit,class,description\nTractor,h,equipment,\"a tractor, 70hp\"\n")
    _write(root, "aa/material_requirements.csv", "material,requires,amount,unit\nTractor,Diesel,13.2,[gal_us]/h\n")
    _write(root, "aa/price_lists.csv", "prices,location,year\nprices.csv,US,2009\n")
    _write(root, "aa/prices.csv", "material,price,unit\nDiesel,2.81,us$/[gal_us]\n\"Seed, treated\",1.5,us$/[lb_av]\n",
           crlf=True)
    _write(root, "aa/unlisted.csv", "material,price,unit\nDiesel,9.99,us$/[gal_us]\n")
    _write(root, "aa/f1/schedule.csv", "start,duration,phase,yield,unit\n2009-03-01,1 mon,disc,,\n")
    _write(root, "aa/f1/operations.csv", "phase,material,amount,unit,note\ndisc,Tractor,20,h,\"\"\ndisc,Diesel,,,\n")
    _write(root, "aa/orphan/operations.csv", "phase,material,amount,unit,note\ndisc,Tractor,5,h,\n")
    _write(root, "rr/s1/CA-Corn,_Grain.csv",
           "material,location,phase,operation,commodity,unit,amount\nSeed,CA,plant,,,[lb_av],30\n")
    _write(root, "rr/r1/CA-prices.csv", "material,location,year,price,unit\nSeed,CA,2009,0.5,[lb_av]\n")
    _write(root, "rr/s1/files.csv", "filename,type,location,year,commodity\n\"rr/s1/CA-Corn,_Grain.csv\",production,CA,2010,\n")
    _write(root, "node_modules/x/files.csv", "filename,type,location,year,commodity\nx.csv,prices,US,2009,\n")
    return root


def test_linear_trend_flat_and_sloped(spark):
    from cropcost.operators.labor import linear_trend

    df = spark.createDataFrame(
        [("06", 2008, 100.0), ("06", 2010, 110.0), ("06", 2012, 120.0), ("41", 2010, 50.0), ("41", 2010, 70.0)],
        "boundary string, year int, rent double",
    )
    fits = {r.boundary: (r.m, r.b, r.n) for r in linear_trend(df, ["boundary"], "year", "rent").collect()}
    m, b, n = fits["06"]
    assert (round(m, 6), n) == (5.0, 3) and abs(m * 2014 + b - 130.0) < 1e-6
    assert fits["41"] == (0.0, 60.0, 2)
