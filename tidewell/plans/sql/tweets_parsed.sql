{{tweets}}
